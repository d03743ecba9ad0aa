-- Per patience of 2 or 5 requests: the URLs that a download fetches, and how its runs end.
WITH RECURSIVE responses AS (
    SELECT *, row_number() OVER (PARTITION BY currency_code, page_url ORDER BY response_id) AS turn,
           if(http_status < 400 AND coalesce(wait_ms, 0) <= 120000 AND json_valid(body),
              body, NULL) AS doc
    FROM (SELECT DISTINCT * FROM service_responses)
), good AS (
    SELECT unnest([2, 5]) AS patience, * FROM (
        SELECT currency_code, page_url, turn, strlen(body) AS body_bytes,
               coalesce(json_array_length(doc, '$.Items'), 0)::INT AS item_count,
               nullif(doc ->> '$.NextPageLink', '') AS link
        FROM responses
        WHERE json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$.Items'), 'ARRAY') = 'ARRAY'
        QUALIFY turn = min(turn) OVER (PARTITION BY currency_code, page_url))
), landing AS MATERIALIZED (
    FROM good WHERE turn <= patience
), walks AS (
    SELECT unnest([2, 5]) AS patience, currency_code, page_url, [page_url] AS path
    FROM (SELECT DISTINCT currency_code, page_url FROM responses WHERE is_start)
    UNION ALL
    SELECT patience, currency_code, link, list_append(path, link)
    FROM walks JOIN landing USING (patience, currency_code, page_url)
    WHERE NOT list_contains(path, link)
), reached AS (
    FROM (SELECT patience, currency_code, page_url, min(len(path))::INT AS page_no
          FROM walks GROUP BY ALL)
    LEFT JOIN landing USING (patience, currency_code, page_url)
), pulls AS (
    SELECT patience, currency_code, place, bool_and(turn IS NOT NULL) AS is_whole
    FROM (SELECT unnest([2, 5]) AS patience, * FROM (
        SELECT unnest(['USD', 'EUR', 'GBP', 'CHF', 'AUD', 'JPY']) AS currency_code,
               unnest(range(6)) AS place))
    LEFT JOIN reached USING (patience, currency_code)
    GROUP BY ALL
)
SELECT patience, currency_code, page_url, page_no, coalesce(turn, patience)::INT AS requests,
       item_count, body_bytes, if(is_whole, 'RUNNING', 'FAILED') AS run_status
FROM reached JOIN pulls own USING (patience, currency_code)
WHERE NOT EXISTS (
    FROM pulls earlier
    WHERE earlier.patience = own.patience AND earlier.place < own.place AND NOT earlier.is_whole)
