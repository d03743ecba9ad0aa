SELECT currency_code, 'service' AS panel, min(service_name) AS name, count(*) AS meter_count,
       avg(retail_price) AS avg_price
FROM paid_offers WHERE service IS NOT NULL GROUP BY currency_code, service
QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY count(*) DESC, service) <= 15
UNION ALL
SELECT currency_code, 'region', min(arm_region_name), count(*), avg(retail_price)
FROM paid_offers WHERE region_key IS NOT NULL GROUP BY currency_code, region_key
UNION ALL
SELECT currency_code, 'category', min(label), sum(meters)::BIGINT, avg(mean)
FROM (SELECT currency_code, coalesce(min(service_family), 'Other') AS label, count(*) AS meters,
             avg(retail_price) AS mean
      FROM paid_offers GROUP BY currency_code, family, sku)
GROUP BY currency_code, lower(rtrim(label, ' '))
