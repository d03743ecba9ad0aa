SELECT * FROM named_prices
JOIN (SELECT meter_id, currency_code, max(effective_start_date) AS effective_start_date
      FROM retail_prices GROUP BY ALL) USING (meter_id, currency_code, effective_start_date)
