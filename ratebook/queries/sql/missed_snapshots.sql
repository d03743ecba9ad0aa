WITH due AS (
    SELECT strftime(month, '%Y%m') AS snapshot_id,
           unnest(['USD', 'EUR', 'GBP', 'CHF', 'AUD', 'JPY']) AS currency_code
    FROM generate_series(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 3 MONTH) months(month)
)
SELECT due.*,
       CASE WHEN r.snapshot_id IS NULL THEN 'never_started'
            WHEN lower(rtrim(status, ' ')) IN ('failed', 'running') THEN lower(rtrim(status, ' '))
            ELSE 'unknown' END AS run_state,
       (SELECT count(*) FROM run_diagnostics WHERE strftime(created_utc, '%Y%m') = due.snapshot_id)
           AS calls
FROM due LEFT JOIN snapshot_runs r USING (snapshot_id, currency_code)
WHERE lower(rtrim(status, ' ')) IS DISTINCT FROM 'succeeded'
