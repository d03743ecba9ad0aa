WITH cells AS (
    SELECT object_name, column_name, spelling
    FROM (SELECT 'current_prices' AS object_name, * FROM newest_prices
          UNION ALL BY NAME SELECT 'price_history' AS object_name, * FROM retail_prices)
    UNPIVOT (spelling FOR column_name IN (
        service_family, service_name, arm_region_name, product_name, sku_name))
    UNION ALL
    SELECT 'snapshot_run_summary', 'status', status FROM snapshot_runs WHERE status IS NOT NULL
)
SELECT DISTINCT object_name, column_name, spelling,
       count(*) OVER (PARTITION BY object_name, column_name, name) AS matching_rows,
       count(DISTINCT name) OVER (PARTITION BY object_name, column_name) AS distinct_names
FROM (SELECT *, lower(rtrim(spelling, ' ')) AS name FROM cells)
