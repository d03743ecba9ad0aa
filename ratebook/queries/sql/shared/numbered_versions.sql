SELECT meter_id, currency_code, effective_start_date, retail_price, unit_price, product_name,
       sku_name, service_name, service_family, arm_region_name, location_name, meter_name,
       last_seen_utc,
       row_number() OVER (PARTITION BY meter_id, currency_code ORDER BY effective_start_date DESC)
           AS price_version
FROM retail_prices
