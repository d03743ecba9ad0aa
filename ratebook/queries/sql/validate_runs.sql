SELECT snapshot_id, currency_code, found[1] AS column_name, found[2] AS problem
FROM (
    SELECT *, unnest([
        if(started_utc IS NULL, ['started_utc', 'missing'], NULL),
        if(status IS NULL, ['status', 'missing'], NULL),
        if(lower(rtrim(status, ' ')) NOT IN ('running', 'succeeded', 'failed'),
           ['status', 'unknown'], NULL),
        if(length(rtrim(snapshot_id, ' ')) > 8, ['snapshot_id', 'too_long'], NULL),
        if(length(rtrim(currency_code, ' ')) > 10, ['currency_code', 'too_long'], NULL)]) AS found
    FROM snapshot_runs
)
WHERE found IS NOT NULL
