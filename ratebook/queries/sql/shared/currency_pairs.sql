SELECT meter_id, effective_start_date, local.currency_code, local.retail_price AS local_price,
       usd.retail_price AS usd_price, local_price::DOUBLE / usd_price::DOUBLE AS rate,
       date_trunc('month', effective_start_date)::DATE AS start_month
FROM retail_prices AS local JOIN retail_prices AS usd USING (meter_id, effective_start_date)
WHERE local.currency_code != 'USD' AND usd.currency_code = 'USD'
  AND local.retail_price > 0 AND usd.retail_price > 0
