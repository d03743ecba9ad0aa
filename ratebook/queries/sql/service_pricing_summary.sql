SELECT min(service_family) AS service_family, min(service_name) AS service_name, currency_code,
       min(arm_region_name) AS arm_region_name, count(DISTINCT meter_id) AS meter_count,
       min(retail_price) AS min_price, max(retail_price) AS max_price,
       avg(retail_price) AS avg_price, max(last_seen_utc) AS last_updated
FROM named_prices WHERE retail_price > 0
GROUP BY family, service, currency_code, region_key ORDER BY meter_count DESC
