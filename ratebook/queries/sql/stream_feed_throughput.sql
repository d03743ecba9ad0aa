SELECT currency_code, date_trunc('minute', fetched_utc) AS minute_start, count(*) AS item_count,
       count(*) FILTER (NOT is_valid) AS invalid_count, max(fetched_utc) AS last_fetched_utc
FROM staged_checked GROUP BY ALL
