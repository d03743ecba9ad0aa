SELECT snapshot_id, currency_code, started_utc,
       if(loaded IS NULL, finished_utc, TIMESTAMP '2027-01-01 01:30:00') AS finished_utc,
       if(loaded IS NULL, status, 'SUCCEEDED') AS status,
       coalesce(loaded, item_count)::INT AS item_count
FROM snapshot_runs
LEFT JOIN (
    SELECT snapshot_id, currency_code,
           count(DISTINCT (page_id, chunk, meter_id, effective_start_date)) FILTER (is_valid)
               AS loaded
    FROM staged_checked GROUP BY ALL
) USING (snapshot_id, currency_code)
