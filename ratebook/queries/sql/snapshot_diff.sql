WITH listed AS (
    SELECT snapshot_id, meter_id, currency_code, effective_start_date AS start, retail_price
    FROM (SELECT snapshot_id, meter_id, currency_code,
                 max(effective_start_date) AS effective_start_date
          FROM snapshot_map GROUP BY ALL)
    LEFT JOIN retail_prices USING (meter_id, effective_start_date, currency_code)
)
SELECT meter_id, currency_code,
       CASE WHEN o.start IS NULL THEN 'added' WHEN n.start IS NULL THEN 'removed'
            WHEN n.start > o.start THEN 'newer' ELSE 'older' END AS change_kind,
       o.start AS old_start_date, n.start AS new_start_date,
       o.retail_price AS old_price, n.retail_price AS new_price
FROM (FROM listed WHERE snapshot_id = '202507') o
FULL JOIN (FROM listed WHERE snapshot_id = '202510') n USING (meter_id, currency_code)
WHERE o.start IS DISTINCT FROM n.start
