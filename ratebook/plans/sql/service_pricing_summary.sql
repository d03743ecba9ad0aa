-- Meters and price range per family, service, currency and region, over all paid versions.
SELECT min(p.service_family) AS service_family,
       min(p.service_name) AS service_name,
       currency_code,
       min(p.arm_region_name) AS arm_region_name,
       count(DISTINCT meter_id) AS meter_count,
       min(retail_price) AS min_price,
       max(retail_price) AS max_price,
       double(sum(retail_price)) / count(*) AS avg_price,
       max(last_seen_utc) AS last_updated
FROM {prefix}retail_prices p
WHERE retail_price > 0
GROUP BY lower(rtrim(p.service_family)), lower(rtrim(p.service_name)), currency_code,
         lower(rtrim(p.arm_region_name))
