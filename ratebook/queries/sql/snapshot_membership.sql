SELECT * FROM snapshot_map
UNION
SELECT meter_id, effective_start_date, currency_code, snapshot_id FROM staged_valid
