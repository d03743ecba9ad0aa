SELECT meter_id, effective_start_date, currency_code, product_name, sku_name, service_name,
       meter_name, retail_price, arm_region_name, last_seen_utc
FROM retail_prices
ORDER BY last_seen_utc DESC, meter_id, effective_start_date, currency_code LIMIT 5
