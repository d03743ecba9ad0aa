SELECT min(arm_region_name) AS region, count(*) AS meter_count, avg(retail_price) AS avg_price
FROM paid_offers WHERE currency_code = 'USD' AND region_key IS NOT NULL
GROUP BY region_key ORDER BY meter_count DESC
