SELECT * FROM snapshot_runs ANTI JOIN feed_items USING (snapshot_id, currency_code)
UNION ALL
SELECT DISTINCT snapshot_id, currency_code, TIMESTAMP '2027-01-01 01:30:00', NULL, 'RUNNING', NULL
FROM feed_items
