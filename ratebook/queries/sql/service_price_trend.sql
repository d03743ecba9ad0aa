SELECT effective_start_date, avg(retail_price) AS price, min(service_name) AS service_name
FROM named_prices WHERE currency_code = 'USD' AND service = 'virtual machines' AND retail_price > 0
GROUP BY effective_start_date ORDER BY effective_start_date DESC
