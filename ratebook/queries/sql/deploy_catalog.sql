SELECT 'retail_prices' AS object_name, 'table' AS object_kind, count(*) AS row_count
FROM retail_prices
UNION ALL SELECT 'snapshot_runs', 'table', count(*) FROM snapshot_runs
UNION ALL SELECT 'snapshot_map', 'table', count(*) FROM snapshot_map
UNION ALL SELECT 'current_prices', 'view', count(*) FROM newest_prices
UNION ALL SELECT 'price_history', 'view', count(*) FROM retail_prices
UNION ALL SELECT 'snapshot_run_summary', 'view', count(*) FROM snapshot_runs
UNION ALL SELECT 'service_pricing_summary', 'view',
                 count(DISTINCT (family, service, currency_code, region_key))
          FROM named_prices WHERE retail_price > 0
