SELECT meter_id, product_name, sku_name, service_name, meter_name, arm_region_name AS region,
       coalesce(retail_price, 0)::DOUBLE AS price, unit_of_measure AS unit, effective_start_date
FROM newest_prices
WHERE currency_code = 'USD'
  AND (lower(product_name) LIKE '%k4_g2%' OR lower(sku_name) LIKE '%k4_g2%'
       OR lower(service_name) LIKE '%k4_g2%' OR lower(meter_name) LIKE '%k4_g2%')
ORDER BY retail_price DESC NULLS LAST, meter_id LIMIT 50
