WITH merged AS (
    SELECT * FROM landed_checked WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY meter_id, effective_start_date, currency_code
                               ORDER BY snapshot_id DESC, page_id DESC, chunk DESC, item_pos) = 1
)
SELECT * FROM retail_prices ANTI JOIN merged USING (meter_id, effective_start_date, currency_code)
UNION ALL
SELECT meter_id, effective_start_date, currency_code, retail_price, unit_price, unit_of_measure,
       arm_region_name, location_name, product_id, product_name, sku_id, sku_name, service_id,
       service_name, service_family, meter_name, arm_sku_name, reservation_term, price_type,
       is_primary_meter_region, tier_minimum_units, availability_id, fetched_utc
FROM merged
