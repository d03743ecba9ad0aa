SELECT meter_id, effective_start_date, currency_code, snapshot_id,
       lag(snapshot_id) OVER turns AS previous_snapshot_id,
       lag(retail_price) OVER turns AS old_price, retail_price AS new_price,
       lag(price_type) OVER turns AS old_price_type, price_type AS new_price_type
FROM staged_winners
WINDOW turns AS (PARTITION BY meter_id, effective_start_date, currency_code ORDER BY snapshot_id)
QUALIFY previous_snapshot_id IS NOT NULL AND old_price IS DISTINCT FROM new_price
