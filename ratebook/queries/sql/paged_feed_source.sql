WITH RECURSIVE links AS (
    SELECT a.page_id AS source, b.page_id AS target
    FROM landed_pages a JOIN landed_pages b USING (snapshot_id, currency_code)
    WHERE a.link = b.page_url
), walks(page_id, path) AS (
    SELECT page_id, [page_id] FROM landed_pages WHERE is_start
    UNION ALL
    SELECT target, list_append(path, target)
    FROM walks JOIN links ON source = page_id WHERE NOT list_contains(path, target)
), reached AS (
    SELECT page_id, min(len(path))::INT AS page_no FROM walks GROUP BY ALL
), onward AS (
    SELECT source AS page_id, max(page_no) AS next_no
    FROM links JOIN reached ON target = reached.page_id GROUP BY source
)
SELECT page_id, snapshot_id, currency_code, page_no, coalesce(len(items), 0)::INT AS item_count,
       CASE WHEN NOT readable THEN 'unreadable' WHEN link IS NULL THEN 'last'
            WHEN next_no IS NULL THEN 'broken' WHEN next_no <= page_no THEN 'loop'
            ELSE 'linked' END AS outcome
FROM landed_pages JOIN reached USING (page_id) LEFT JOIN onward USING (page_id)
