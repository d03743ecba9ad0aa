SELECT DISTINCT *
FROM retail_prices JOIN snapshot_map USING (meter_id, effective_start_date, currency_code)
WHERE snapshot_id = '202512' AND currency_code = 'USD'
