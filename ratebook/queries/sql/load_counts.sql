SELECT row_number() OVER (ORDER BY job) AS load_no, *
FROM (
    SELECT 'backfill' AS job, min(snapshot_id) AS first_snapshot_id,
           max(snapshot_id) AS last_snapshot_id, count(*) AS delivered_items,
           count(*) FILTER (NOT is_valid) AS invalid_items
    FROM staged_checked JOIN (SELECT page_id, item_pos FROM feed_items) USING (page_id, item_pos)
    UNION ALL
    SELECT 'snapshot', min(snapshot_id), max(snapshot_id), count(*), count(*) FILTER (NOT is_valid)
    FROM landed_checked JOIN (SELECT page_id FROM feed_pages) USING (page_id)
    WHERE snapshot_id = '202701' AND currency_code IN ('USD', 'EUR', 'GBP', 'CHF', 'AUD', 'JPY')
)
WHERE delivered_items > 0
