-- As snapshot_prices. Both sides are bucketed on the key, and the map's copies are gone already.
SELECT /*+ MERGE(m) */ p.*, m.snapshot_id
FROM {prefix}prices_by_key p
JOIN {prefix}map_by_key m
  ON p.meter_id = m.meter_id
 AND p.effective_start_date = m.effective_start_date
 AND p.currency_code = m.currency_code
WHERE m.snapshot_id = {snapshot} AND ({currency} IS NULL OR m.currency_code = {currency})
