-- Every page once, with its items and its link if it is readable.
SELECT * EXCLUDE (body, doc),
       CASE WHEN readable THEN coalesce((doc -> '$.Items')::JSON[], []) END AS items,
       CASE WHEN readable THEN nullif(doc ->> '$.NextPageLink', '') END AS link
FROM (
    SELECT *, coalesce(json_type(doc) = 'OBJECT'
                       AND coalesce(json_type(doc, '$.Items'), 'ARRAY') = 'ARRAY',
                       false) AS readable
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_pages)
)
