SELECT (SELECT count(*) FROM retail_prices) AS price_rows,
       (SELECT count(*) FROM snapshot_runs) AS run_rows
