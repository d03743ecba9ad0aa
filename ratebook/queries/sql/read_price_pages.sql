SELECT page_id, snapshot_id, currency_code, readable, len(items)::INT AS item_count,
       link AS next_page_link
FROM landed_pages
