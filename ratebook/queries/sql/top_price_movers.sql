-- The quotient is rounded in whole numbers, since DuckDB divides decimals as doubles.
WITH moves AS (
    SELECT *, if(retail_price > old_price, 'rise', 'cut') AS direction,
           (retail_price * 10000000000)::HUGEINT AS new_units,
           (old_price * 10000000000)::HUGEINT AS old_units,
           (2000000 * new_units + old_units) // (2 * old_units) AS millionths
    FROM price_steps
    WHERE service IS NOT NULL AND old_price > 0 AND retail_price > 0 AND old_price != retail_price
)
SELECT currency_code, service, direction,
       row_number() OVER (PARTITION BY currency_code, service, direction
                          ORDER BY if(direction = 'rise', -millionths, millionths), meter_id,
                                   effective_start_date)::INT AS move_rank,
       meter_id, effective_start_date, millionths::DECIMAL(38, 0) * 0.000001 AS price_ratio
FROM moves QUALIFY move_rank <= 5
