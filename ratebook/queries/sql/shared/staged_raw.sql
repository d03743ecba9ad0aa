-- Every staged item once, as it was sent.
SELECT DISTINCT * FROM feed_items
