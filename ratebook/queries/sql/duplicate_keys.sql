SELECT table_name, lower(rtrim(meter_id, ' ')) AS meter_id, effective_start_date,
       upper(rtrim(currency_code, ' ')) AS currency_code,
       lower(rtrim(snapshot_id, ' ')) AS snapshot_id, count(*) AS occurrences
FROM (SELECT 'retail_prices' AS table_name, * FROM retail_prices
      UNION ALL BY NAME SELECT 'snapshot_runs' AS table_name, * FROM snapshot_runs
      UNION ALL BY NAME SELECT 'snapshot_map' AS table_name, * FROM snapshot_map)
GROUP BY 1, 2, 3, 4, 5 HAVING occurrences > 1
