-- Every spelling of a name with the rows that it finds, and the distinct names of its column.
-- Both uses of the spellings need the same columns, so they share one scan and one shuffle.
WITH spellings AS (
    SELECT object_name, column_name, name, name COLLATE UTF8_BINARY AS spelling, count(*) AS found
    FROM ({names})
    GROUP BY ALL
), totals AS (
    SELECT object_name, column_name,
           count(DISTINCT name) FILTER (WHERE found > 0) AS distinct_names
    FROM spellings
    GROUP BY object_name, column_name
)
SELECT object_name, column_name, CAST(spelling AS STRING) AS spelling,
       sum(found) OVER (PARTITION BY object_name, column_name, name) AS matching_rows,
       distinct_names
FROM (SELECT /*+ BROADCAST(totals) */ * FROM spellings JOIN totals USING (object_name, column_name))
