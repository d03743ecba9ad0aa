WITH RECURSIVE listings AS (
    SELECT DISTINCT meter_id, product_id FROM retail_prices WHERE product_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.product_id AS source, b.product_id AS target
    FROM listings a JOIN listings b USING (meter_id)
), reach(product_id, relative) AS (
    FROM links UNION SELECT product_id, target FROM reach JOIN links ON source = relative
), members AS (
    SELECT product_id, min(relative) AS lineage_id FROM reach GROUP BY ALL
)
SELECT * FROM members
JOIN (SELECT lineage_id, count(DISTINCT product_id) AS product_count,
             count(DISTINCT meter_id) AS meter_count
      FROM members JOIN listings USING (product_id) GROUP BY ALL) USING (lineage_id)
