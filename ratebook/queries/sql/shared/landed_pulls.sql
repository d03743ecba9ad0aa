SELECT snapshot_id, currency_code,
       count(*) AS pages,
       count(*) FILTER (NOT readable) AS unreadable_pages,
       coalesce(sum(len(items)), 0)::BIGINT AS item_count,
       count(*) FILTER (link IS NOT NULL AND found IS NULL) AS open_links,
       bool_or(is_start) AND unreadable_pages = 0 AND open_links = 0 AS is_complete,
       max(fetched_utc) AS last_fetched_utc
FROM landed_pages
LEFT JOIN (SELECT DISTINCT snapshot_id, currency_code, page_url AS link, true AS found
           FROM feed_pages) USING (snapshot_id, currency_code, link)
GROUP BY snapshot_id, currency_code
