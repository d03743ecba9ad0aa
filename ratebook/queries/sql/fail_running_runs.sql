SELECT * REPLACE (if(aborted, TIMESTAMP '2027-01-01 01:30:00', finished_utc) AS finished_utc,
                  if(aborted, 'FAILED', status) AS status)
FROM (SELECT *, coalesce(lower(rtrim(status, ' ')) = 'running' AND snapshot_id = '202612', false)
                    AS aborted
      FROM snapshot_runs)
