SELECT meter_id, currency_code, effective_start_date, retail_price, unit_price, unit_of_measure,
       arm_region_name, location_name, product_name, sku_name, service_name, service_family,
       meter_name, arm_sku_name, price_type, last_seen_utc
FROM newest_prices
