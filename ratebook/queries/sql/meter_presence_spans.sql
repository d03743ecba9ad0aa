WITH present AS (
    SELECT *, dense_rank() OVER (PARTITION BY currency_code ORDER BY snapshot_id DESC) AS age
    FROM (SELECT DISTINCT meter_id, currency_code, snapshot_id
          FROM snapshot_map JOIN succeeded_runs USING (snapshot_id, currency_code))
)
SELECT meter_id, currency_code, min(snapshot_id) AS first_snapshot_id,
       max(snapshot_id) AS last_snapshot_id, count(*) AS snapshots, min(age) = 1 AS still_listed
FROM (SELECT *, age - row_number() OVER (PARTITION BY meter_id, currency_code ORDER BY age) AS span
      FROM present)
GROUP BY meter_id, currency_code, span
