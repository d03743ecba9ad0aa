SELECT * REPLACE (if(expired, TIMESTAMP '2027-01-01 01:30:00', finished_utc) AS finished_utc,
                  if(expired, 'FAILED', status) AS status)
FROM (SELECT *, coalesce(lower(rtrim(status, ' ')) = 'running'
                         AND started_utc < TIMESTAMP '2026-12-31 23:00:00', false) AS expired
      FROM snapshot_runs)
