WITH regions AS (
    SELECT currency_code, sku, count(*) AS regions,
           first(region_key ORDER BY mean, region_key) AS cheapest_region,
           min(mean) AS cheapest_avg_price
    FROM (SELECT currency_code, sku, region_key, avg(retail_price) AS mean
          FROM paid_offers WHERE region_key IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), skus AS (
    SELECT currency_code, sku, count(*) AS meter_count, avg(retail_price) AS avg_price,
           min(retail_price) AS min_price, max(retail_price) AS max_price,
           first(meter_id ORDER BY retail_price DESC, meter_id) AS dearest_meter_id
    FROM paid_offers WHERE sku IS NOT NULL GROUP BY ALL
)
SELECT skus.*, coalesce(regions, 0) AS region_count, cheapest_region, cheapest_avg_price
FROM skus LEFT JOIN regions r USING (currency_code, sku)
