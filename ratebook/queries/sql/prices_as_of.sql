SELECT * FROM quarterly_prices WHERE effective_start_date IS NOT NULL
