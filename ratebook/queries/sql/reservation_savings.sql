WITH paid AS (
    SELECT *, lower(rtrim(price_type, ' ')) AS kind FROM staged_valid WHERE retail_price > 0
), hourly AS (
    SELECT snapshot_id, meter_id, effective_start_date, currency_code,
           min(retail_price) AS hourly_price
    FROM paid
    WHERE kind = 'consumption' AND lower(rtrim(unit_of_measure, ' ')) = '1 hour'
      AND coalesce(tier_minimum_units, 0) = 0
    GROUP BY ALL
), reserved AS (
    SELECT snapshot_id, meter_id, effective_start_date, currency_code,
           CASE lower(rtrim(reservation_term, ' ')) WHEN '1 year' THEN 1 WHEN '3 years' THEN 3 END
               AS term_years,
           min(retail_price) AS reserved_price
    FROM paid WHERE kind = 'reservation' AND term_years IS NOT NULL GROUP BY ALL
)
SELECT snapshot_id, meter_id, effective_start_date, currency_code, term_years, hourly_price,
       reserved_price,
       1 - reserved_price::DOUBLE / (hourly_price::DOUBLE * 8760 * term_years) AS saving_ratio
FROM hourly JOIN reserved USING (snapshot_id, meter_id, effective_start_date, currency_code)
