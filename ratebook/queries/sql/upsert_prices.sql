WITH merged AS (
SELECT meter_id, effective_start_date, currency_code, retail_price, unit_price, unit_of_measure,
       arm_region_name, location_name, product_id, product_name, sku_id, sku_name, service_id,
       service_name, service_family, meter_name, arm_sku_name, reservation_term, price_type,
       is_primary_meter_region, tier_minimum_units, availability_id
FROM staged_winners WHERE snapshot_id = '202601'
), unchanged AS (
    FROM merged INTERSECT SELECT * EXCLUDE (last_seen_utc) FROM retail_prices
)
SELECT *, 'untouched' AS merge_action
FROM retail_prices ANTI JOIN merged USING (meter_id, effective_start_date, currency_code)
UNION ALL
SELECT merged.*, TIMESTAMP '2026-01-01 03:00:00',
       CASE WHEN p.meter_id IS NULL THEN 'inserted'
            WHEN unchanged.meter_id IS NULL THEN 'changed' ELSE 'refreshed' END
FROM merged
LEFT JOIN retail_prices p USING (meter_id, effective_start_date, currency_code)
LEFT JOIN unchanged USING (meter_id, effective_start_date, currency_code)
