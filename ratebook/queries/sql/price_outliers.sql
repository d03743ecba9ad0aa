WITH peers AS (
    SELECT sku_id, currency_code, count(*) AS peer_count,
           list(retail_price ORDER BY retail_price) AS sorted,
           sorted[(peer_count + 1) // 2] + sorted[peer_count // 2 + 1] AS twice_median
    FROM paid_offers GROUP BY sku_id, currency_code HAVING peer_count >= 3
)
SELECT meter_id, currency_code, sku_id, retail_price, twice_median::DOUBLE / 2 AS median_price,
       peer_count,
       CASE WHEN 2 * retail_price > 5 * twice_median THEN 'high'
            WHEN 10 * retail_price < twice_median THEN 'low' END AS direction
FROM paid_offers JOIN peers USING (sku_id, currency_code) WHERE direction IS NOT NULL
