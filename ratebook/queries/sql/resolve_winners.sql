SELECT * EXCLUDE (snapshot_id, page_id, item_pos, fetched_utc, chunk, problems, is_valid),
       snapshot_id, page_id, item_pos
FROM staged_winners
QUALIFY snapshot_id = max(snapshot_id) OVER (
    PARTITION BY meter_id, effective_start_date, currency_code)
