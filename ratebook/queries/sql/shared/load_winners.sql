-- The rows that loading 202701 merges.
SELECT meter_id, effective_start_date, currency_code, retail_price, unit_price, unit_of_measure,
       arm_region_name, location_name, product_id, product_name, sku_id, sku_name, service_id,
       service_name, service_family, meter_name, arm_sku_name, reservation_term, price_type,
       is_primary_meter_region, tier_minimum_units, availability_id
FROM landed_checked JOIN load_outcomes USING (snapshot_id, currency_code)
WHERE sound
QUALIFY row_number() OVER (PARTITION BY meter_id, effective_start_date, currency_code
                           ORDER BY page_id DESC, chunk DESC, item_pos) = 1
