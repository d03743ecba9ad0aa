WITH merged AS (FROM load_winners WHERE currency_code IN ('USD', 'EUR')),
started AS (FROM load_outcomes WHERE currency_code IN ('USD', 'EUR')),
prices AS (
    SELECT currency_code, count(*) AS price_rows,
           count(*) FILTER (last_seen_utc = TIMESTAMP '2027-01-01 05:00:00') AS refreshed_rows,
           sum(retail_price) AS price_sum
    FROM (FROM retail_prices ANTI JOIN merged USING (meter_id, effective_start_date, currency_code)
          UNION ALL SELECT *, TIMESTAMP '2027-01-01 05:00:00' FROM merged)
    GROUP BY ALL
), mapped AS (
    SELECT currency_code, count(*) AS keys
    FROM (SELECT * EXCLUDE (snapshot_id) FROM snapshot_map WHERE snapshot_id = '202701'
          UNION SELECT meter_id, effective_start_date, currency_code FROM merged)
    GROUP BY ALL
), runs AS (
    SELECT currency_code,
           if(lower(rtrim(status, ' ')) = 'running' AND started_utc < TIMESTAMP '2027-01-01 03:00',
              'FAILED', status) AS status,
           started_utc, item_count
    FROM snapshot_runs ANTI JOIN started USING (currency_code) WHERE snapshot_id = '202701'
    UNION ALL SELECT currency_code, status, TIMESTAMP '2027-01-01 05:00:00', item_count FROM started
)
SELECT prices.*, coalesce(keys, 0) AS mapped_keys, status, started_utc, item_count
FROM prices LEFT JOIN mapped USING (currency_code) LEFT JOIN runs USING (currency_code)
