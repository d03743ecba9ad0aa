-- The newest version of every series, picked within its bucket. A long series lies in several
-- slices, whose newest versions then meet once more.
WITH newest AS (
    SELECT * EXCEPT (age)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY meter_id, currency_code, slice ORDER BY effective_start_date DESC) AS age
        FROM {prefix}prices_by_series
    )
    WHERE age = 1
)
SELECT * EXCEPT (slice) FROM newest WHERE slice = 0
UNION ALL
SELECT * EXCEPT (slice, age)
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY meter_id, currency_code ORDER BY effective_start_date DESC) AS age
    FROM newest
    WHERE {is_sliced} AND slice > 0
)
WHERE age = 1
