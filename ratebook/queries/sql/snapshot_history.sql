SELECT * REPLACE (coalesce(items_per_second, 0) AS items_per_second) FROM run_summaries
ORDER BY started_utc DESC NULLS LAST, snapshot_id, currency_code LIMIT 20
