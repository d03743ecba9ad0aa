SELECT min(arm_region_name) AS region, avg(retail_price) AS avg_price, count(*) AS meter_count
FROM paid_offers WHERE currency_code = 'USD' AND sku = 'k4 g2' AND region_key IS NOT NULL
GROUP BY region_key ORDER BY avg_price, region_key LIMIT 1
