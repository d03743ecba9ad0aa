WITH base AS (
    SELECT meter_id, currency_code, last(retail_price ORDER BY effective_start_date) AS base_price
    FROM retail_prices WHERE effective_start_date <= TIMESTAMP '2025-01-01' GROUP BY ALL
)
SELECT account_id, currency_code, date_trunc('month', used_utc)::DATE AS usage_month,
       count(*) AS line_count, sum(cost) AS actual_cost,
       sum(round(quantity * base_price, 6)) AS base_cost, actual_cost - base_cost AS price_effect
FROM priced_usage JOIN base USING (meter_id, currency_code)
WHERE cost IS NOT NULL AND base_price IS NOT NULL GROUP BY 1, 2, 3
