SELECT meter_id, currency_code, seen AS last_seen_utc, count(*) AS missed_runs,
       effective_start_date, retail_price, service_name
FROM (SELECT meter_id, currency_code, max(last_seen_utc) AS seen FROM retail_prices GROUP BY ALL)
JOIN newest_prices USING (meter_id, currency_code)
JOIN succeeded_runs USING (currency_code)
WHERE started_utc > seen GROUP BY ALL
