WITH merged AS (FROM load_winners WHERE currency_code = 'USD')
SELECT * FROM retail_prices ANTI JOIN merged USING (meter_id, effective_start_date, currency_code)
UNION ALL
SELECT *, TIMESTAMP '2027-01-01 01:30:00' FROM merged
