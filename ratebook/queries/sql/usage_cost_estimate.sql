SELECT usage_id, account_id, currency_code, effective_start_date, retail_price, cost,
       CASE WHEN NOT EXISTS (FROM retail_prices p
                             WHERE p.meter_id = u.meter_id AND p.currency_code = u.currency_code)
                 THEN 'no_series'
            WHEN effective_start_date IS NULL THEN 'too_early'
            WHEN retail_price IS NULL THEN 'no_price'
            WHEN quantity IS NULL THEN 'no_quantity' ELSE 'priced' END AS outcome
FROM priced_usage u
