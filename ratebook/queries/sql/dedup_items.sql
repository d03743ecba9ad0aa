SELECT page_id, item_pos, snapshot_id, chunk, meter_id, effective_start_date, currency_code,
       retail_price, count(*) OVER same_key - 1 AS dropped
FROM staged_valid
WINDOW same_key AS (
    PARTITION BY snapshot_id, page_id, chunk, meter_id, effective_start_date, currency_code)
QUALIFY item_pos = min(item_pos) OVER same_key
