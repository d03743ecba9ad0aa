SELECT * FROM price_list ORDER BY meter_id, currency_code LIMIT 100
