SELECT coalesce(min(service_family), 'Other') AS category,
       coalesce(min(sku_name), 'Unknown') AS name,
       count(*) AS meter_count, avg(retail_price) AS avg_price,
       min(retail_price)::DOUBLE AS min_price, max(retail_price)::DOUBLE AS max_price, family, sku
FROM paid_offers WHERE currency_code = 'USD' GROUP BY family, sku
