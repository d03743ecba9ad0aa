-- The price rows whose keys a snapshot saw, in one currency or, given null, in all.
SELECT p.*, m.snapshot_id
FROM {prefix}retail_prices p
JOIN (SELECT DISTINCT * FROM {prefix}snapshot_map) m
  ON p.meter_id = m.meter_id
 AND p.effective_start_date = m.effective_start_date
 AND p.currency_code = m.currency_code
WHERE m.snapshot_id = snapshot AND (currency IS NULL OR m.currency_code = currency)
