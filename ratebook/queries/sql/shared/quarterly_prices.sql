-- Every series at every quarter start, with its version in force if it has one.
SELECT day::DATE AS as_of_date, grid.meter_id, grid.currency_code, p.effective_start_date,
       p.retail_price
FROM (SELECT *, unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-01-01',
                                       INTERVAL 3 MONTH)) AS day
      FROM (SELECT DISTINCT meter_id, currency_code FROM retail_prices)) grid
ASOF LEFT JOIN retail_prices p ON p.meter_id = grid.meter_id
     AND p.currency_code = grid.currency_code AND day >= p.effective_start_date
