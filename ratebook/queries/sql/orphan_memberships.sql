SELECT DISTINCT m.*, p.meter_id IS NULL AS missing_price, r.snapshot_id IS NULL AS missing_run
FROM snapshot_map m
LEFT JOIN retail_prices p USING (meter_id, effective_start_date, currency_code)
LEFT JOIN snapshot_runs r USING (snapshot_id, currency_code)
WHERE missing_price OR missing_run
