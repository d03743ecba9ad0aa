-- Every usage line once, with the version that was in force.
SELECT u.*, p.effective_start_date, p.retail_price,
       round(u.quantity * p.retail_price, 6)::DECIMAL(38, 6) AS cost
FROM (SELECT DISTINCT * FROM meter_usage) u
ASOF LEFT JOIN retail_prices p ON p.meter_id = u.meter_id AND p.currency_code = u.currency_code
     AND u.used_utc >= p.effective_start_date
