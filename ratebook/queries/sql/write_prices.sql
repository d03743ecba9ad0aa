SELECT currency_code, count(*) AS row_count, count(DISTINCT meter_id) AS meter_count,
       count(*) - count(retail_price) AS null_prices, sum(retail_price) AS price_sum,
       min(effective_start_date) AS first_start, max(effective_start_date) AS last_start
FROM retail_prices GROUP BY ALL
