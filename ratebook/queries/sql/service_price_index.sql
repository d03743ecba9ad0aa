WITH steps AS (
    SELECT currency_code, service, as_of_date AS quarter_start, q.retail_price::DOUBLE AS price,
           lag(price) OVER (PARTITION BY meter_id, currency_code ORDER BY as_of_date) AS old_price
    FROM quarterly_prices q JOIN newest_prices USING (meter_id, currency_code)
    WHERE service IS NOT NULL
), links AS (
    SELECT currency_code, service, quarter_start, count(ratio) AS matched_meters,
           coalesce(geomean(ratio), 1) AS quarter_ratio
    FROM (SELECT *, if(price > 0 AND old_price > 0, price / old_price, NULL) AS ratio FROM steps)
    WHERE quarter_start > DATE '2022-01-01' GROUP BY ALL
)
SELECT *, 100 * product(quarter_ratio) OVER (
              PARTITION BY currency_code, service ORDER BY quarter_start) AS price_index
FROM links
