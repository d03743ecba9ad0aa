SELECT min(service_name) AS name, count(*) AS meter_count, avg(retail_price) AS avg_price,
       min(retail_price)::DOUBLE AS min_price, max(retail_price)::DOUBLE AS max_price
FROM paid_offers WHERE currency_code = 'USD' AND service IS NOT NULL
GROUP BY service ORDER BY meter_count DESC, service LIMIT 15
