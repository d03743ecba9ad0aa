SELECT *
FROM (SELECT count(*) AS price_rows, count(DISTINCT currency_code) AS currencies,
             max(last_seen_utc) AS last_updated FROM retail_prices)
POSITIONAL JOIN (SELECT count(*) AS run_rows, max(started_utc) AS latest_started_utc,
                        max(upper(rtrim(status, ' '))) AS max_status FROM snapshot_runs)
POSITIONAL JOIN (SELECT snapshot_id AS latest_snapshot_id, currency_code AS latest_currency_code,
                        finished_utc AS latest_finished_utc, status AS latest_status,
                        item_count AS latest_item_count
                 FROM snapshot_runs
                 ORDER BY started_utc DESC NULLS LAST, snapshot_id, currency_code LIMIT 1)
