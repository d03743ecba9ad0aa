WITH offered AS (
    SELECT * FROM staged_valid
    WHERE snapshot_id = '202610' AND lower(rtrim(price_type, ' ')) = 'consumption'
      AND retail_price IS NOT NULL
    QUALIFY effective_start_date = max(effective_start_date) OVER (
        PARTITION BY meter_id, currency_code)
), tiers AS (
    SELECT meter_id, currency_code, if(tier_minimum_units > 0, tier_minimum_units, 0) AS low,
           lead(low) OVER (PARTITION BY meter_id, currency_code ORDER BY low) AS high,
           min(retail_price)::DOUBLE AS price
    FROM offered GROUP BY meter_id, currency_code, low
), monthly AS (
    SELECT account_id, meter_id, currency_code, date_trunc('month', used_utc)::DATE AS usage_month,
           sum(quantity) AS quantity
    FROM (SELECT DISTINCT * FROM meter_usage) GROUP BY ALL
)
SELECT monthly.*, (count(*) FILTER (low < quantity))::INT AS tiers_used,
       sum(if(low < quantity, (if(high < quantity, high, quantity) - low) * price, 0)) AS cost
FROM monthly JOIN tiers USING (meter_id, currency_code) WHERE quantity > 0 GROUP BY ALL
