SELECT *, date_diff('second', date_trunc('second', started_utc), date_trunc('second', finished_utc))
              AS duration_seconds,
       CASE WHEN lower(rtrim(status, ' ')) = 'succeeded' AND item_count > 0
            THEN item_count / nullif(duration_seconds, 0) END AS items_per_second
FROM snapshot_runs
