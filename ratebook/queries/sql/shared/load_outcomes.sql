-- The runs that loading 202701 starts: all currencies up to the first unsound one.
WITH counts AS (
    SELECT currency_code, bool_and(is_valid) AS all_valid,
           count(DISTINCT (page_id, chunk, meter_id, effective_start_date)) AS item_count
    FROM landed_checked WHERE snapshot_id = '202701' GROUP BY ALL
), verdicts AS (
    SELECT turn, currency_code, counts.item_count,
           coalesce(is_complete, false) AND coalesce(all_valid, true) AS sound
    FROM (VALUES (1, 'USD'), (2, 'EUR'), (3, 'GBP'), (4, 'CHF'), (5, 'AUD'), (6, 'JPY'))
         AS due(turn, currency_code)
    LEFT JOIN (FROM landed_pulls WHERE snapshot_id = '202701') USING (currency_code)
    LEFT JOIN counts USING (currency_code)
)
SELECT '202701' AS snapshot_id, currency_code, sound, if(sound, 'SUCCEEDED', 'FAILED') AS status,
       if(sound, coalesce(item_count, 0), 0)::INT AS item_count
FROM verdicts
WHERE turn <= (SELECT coalesce(min(turn), 6) FROM verdicts WHERE NOT sound)
