SELECT * EXCLUDE (expired)
FROM runs_after_expiry ANTI JOIN load_outcomes USING (snapshot_id, currency_code)
UNION ALL
SELECT snapshot_id, currency_code, TIMESTAMP '2027-01-01 01:30:00', TIMESTAMP '2027-01-01 01:30:00',
       status, item_count
FROM load_outcomes
