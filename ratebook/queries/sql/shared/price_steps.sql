-- Every version beside the one before it.
SELECT *, lag(effective_start_date) OVER series AS previous_start_date,
       lag(retail_price) OVER series AS old_price
FROM named_prices
WINDOW series AS (PARTITION BY meter_id, currency_code ORDER BY effective_start_date)
