SELECT meter_id, effective_start_date, currency_code, previous_start_date, old_price,
       retail_price AS new_price,
       if(old_price > 0, (retail_price - old_price)::DOUBLE / old_price::DOUBLE, NULL)
           AS change_ratio
FROM price_steps WHERE previous_start_date IS NOT NULL AND old_price IS DISTINCT FROM retail_price
