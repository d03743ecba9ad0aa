SELECT count(*) AS price_rows, count(DISTINCT currency_code) AS currencies,
       max(last_seen_utc) AS last_updated
FROM retail_prices
