WITH sold AS (
    SELECT currency_code, sku_id, region_key, min(retail_price) AS price
    FROM paid_offers GROUP BY ALL
)
SELECT currency_code, a.region_key AS region_a, b.region_key AS region_b, count(*) AS shared_skus,
       count(*) FILTER (a.price < b.price) AS a_cheaper,
       count(*) FILTER (b.price < a.price) AS b_cheaper,
       geomean(b.price::DOUBLE / a.price::DOUBLE) AS price_ratio
FROM sold a JOIN sold b USING (currency_code, sku_id)
WHERE a.region_key < b.region_key GROUP BY ALL
