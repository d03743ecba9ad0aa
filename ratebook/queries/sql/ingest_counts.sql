SELECT snapshot_id, currency_code, pages, deliveries - received AS copies, received, rejected,
       received - rejected - item_count AS duplicates, item_count, distinct_keys
FROM (
    SELECT snapshot_id, currency_code, count(DISTINCT page_id) AS pages, count(*) AS received,
           count(*) FILTER (NOT is_valid) AS rejected,
           count(DISTINCT (page_id, chunk, meter_id, effective_start_date)) FILTER (is_valid)
               AS item_count,
           count(DISTINCT (meter_id, effective_start_date)) FILTER (is_valid) AS distinct_keys
    FROM staged_checked GROUP BY ALL
)
JOIN (SELECT snapshot_id, currency_code, count(*) AS deliveries FROM feed_items GROUP BY ALL)
     USING (snapshot_id, currency_code)
