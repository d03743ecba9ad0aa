SELECT snapshot_id, currency_code, pages, unreadable_pages, open_links,
       coalesce(invalid, 0) AS invalid_items, coalesce(counted, 0) AS item_count,
       CASE WHEN unreadable_pages > 0 THEN 'unreadable_pages'
            WHEN open_links > 0 THEN 'missing_pages'
            WHEN NOT is_complete THEN 'no_start_page'
            WHEN invalid > 0 THEN 'invalid_items' END AS problem
FROM landed_pulls
LEFT JOIN (
    SELECT snapshot_id, currency_code, count(*) FILTER (NOT is_valid) AS invalid,
           count(DISTINCT (page_id, chunk, meter_id, effective_start_date)) FILTER (is_valid)
               AS counted
    FROM landed_checked GROUP BY ALL
) USING (snapshot_id, currency_code)
