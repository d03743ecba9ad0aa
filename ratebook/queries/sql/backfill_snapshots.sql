WITH compared AS (
    SELECT w.snapshot_id, w.currency_code, w.retail_price,
           row_number() OVER turns > 1 OR p.meter_id IS NOT NULL AS known,
           if(row_number() OVER turns > 1, lag(w.retail_price) OVER turns, p.retail_price) AS held
    FROM staged_winners w
    LEFT JOIN retail_prices p USING (meter_id, effective_start_date, currency_code)
    WINDOW turns AS (PARTITION BY w.meter_id, w.effective_start_date, w.currency_code
                     ORDER BY w.snapshot_id)
), effects AS (
    SELECT snapshot_id, currency_code, count(*) FILTER (NOT known) AS inserted,
           count(*) FILTER (known) AS updated,
           count(*) FILTER (known AND held IS DISTINCT FROM retail_price) AS repriced
    FROM compared GROUP BY ALL
), totals AS (
    SELECT snapshot_id, currency_code, count(*) AS received,
           count(*) FILTER (NOT is_valid) AS rejected
    FROM staged_checked GROUP BY ALL
)
SELECT totals.*, coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated,
       coalesce(repriced, 0) AS repriced
FROM totals LEFT JOIN effects USING (snapshot_id, currency_code)
