-- Every run with the second boundaries that it crossed and, if it loaded anything, its rate.
SELECT *,
       CASE WHEN lower(rtrim(status)) = 'succeeded' AND item_count > 0
            THEN try_divide(item_count, duration_seconds) END AS items_per_second
FROM (
    SELECT *, bigint(finished_utc - TIMESTAMP_NTZ '0001-01-01')
              - bigint(started_utc - TIMESTAMP_NTZ '0001-01-01') AS duration_seconds
    FROM {prefix}snapshot_runs
)
