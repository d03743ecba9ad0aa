WITH merged AS (FROM load_winners WHERE currency_code IN ('USD', 'EUR')),
prices AS (
    FROM retail_prices ANTI JOIN merged USING (meter_id, effective_start_date, currency_code)
    UNION ALL SELECT *, NULL FROM merged
), listed AS (
    SELECT * FROM snapshot_map
    UNION SELECT meter_id, effective_start_date, currency_code, '202701' FROM merged
), runs AS (
    SELECT snapshot_id, currency_code FROM snapshot_runs
    UNION SELECT snapshot_id, currency_code FROM load_outcomes WHERE currency_code IN ('USD', 'EUR')
), shown AS (
    SELECT unnest(['retail_prices', 'price_history']) AS object_name, currency_code, retail_price
    FROM prices
    UNION ALL
    SELECT 'current_prices', currency_code, arg_max_null(retail_price, effective_start_date)
    FROM prices GROUP BY meter_id, currency_code
    UNION ALL SELECT 'snapshot_prices', currency_code, retail_price
    FROM prices JOIN listed USING (meter_id, effective_start_date, currency_code)
    WHERE snapshot_id = '202701'
    UNION ALL SELECT 'snapshot_map', currency_code, NULL FROM listed
    UNION ALL SELECT unnest(['snapshot_runs', 'snapshot_run_summary']), currency_code, NULL
    FROM runs
    UNION ALL SELECT 'service_pricing_summary', currency_code, NULL
    FROM prices WHERE retail_price > 0
    GROUP BY currency_code, lower(rtrim(service_family, ' ')), lower(rtrim(service_name, ' ')),
             lower(rtrim(arm_region_name, ' '))
)
SELECT object_name, currency_code, count(*) AS row_count, sum(retail_price) AS price_sum
FROM shown GROUP BY ALL
