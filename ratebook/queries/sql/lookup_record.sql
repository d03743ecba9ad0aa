SELECT meter_id, effective_start_date, currency_code, retail_price, meter_name, service_name
FROM retail_prices WHERE meter_id = '7a1c90e4-5b07-4e11-9d3f-62c8b0d4a5ef' AND currency_code = 'USD'
ORDER BY effective_start_date LIMIT 1
