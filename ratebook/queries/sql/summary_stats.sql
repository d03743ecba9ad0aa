SELECT *
FROM (SELECT count(DISTINCT meter_id) AS total_meters, count(DISTINCT service) AS total_services,
             count(DISTINCT region_key) AS total_regions,
             count(DISTINCT currency_code) AS total_currencies, max(last_seen_utc) AS last_update
      FROM named_prices)
POSITIONAL JOIN (
    SELECT count(*) AS total_snapshots,
           sum(if(lower(rtrim(status, ' ')) = 'succeeded', 1, 0))::BIGINT AS successful_snapshots,
           max(started_utc) AS last_snapshot_date
    FROM snapshot_runs)
