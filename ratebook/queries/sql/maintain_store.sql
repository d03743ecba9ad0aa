WITH newest AS (
    SELECT * FROM staged_winners
    QUALIFY snapshot_id = max(snapshot_id) OVER (
        PARTITION BY meter_id, effective_start_date, currency_code)
), prices AS (
    SELECT currency_code, retail_price, last_seen_utc
    FROM retail_prices ANTI JOIN newest USING (meter_id, effective_start_date, currency_code)
    UNION ALL SELECT currency_code, retail_price, fetched_utc FROM newest
), listed AS (
    SELECT * FROM snapshot_map
    UNION SELECT meter_id, effective_start_date, currency_code, snapshot_id FROM staged_valid
)
SELECT 'retail_prices' AS table_name, currency_code, count(*) AS row_count, count(*) AS stored_rows,
       sum(retail_price) AS price_sum, max(last_seen_utc) AS last_seen_utc
FROM prices GROUP BY currency_code
UNION ALL
SELECT 'snapshot_map', currency_code, count(*), count(*), NULL, NULL
FROM listed GROUP BY currency_code
