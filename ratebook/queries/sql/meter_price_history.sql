SELECT effective_start_date, retail_price::DOUBLE AS price, arm_region_name AS region,
       unit_of_measure AS unit
FROM retail_prices
WHERE meter_id = '7a1c90e4-5b07-4e11-9d3f-62c8b0d4a5ef' AND currency_code = 'USD'
  AND retail_price > 0
ORDER BY effective_start_date
