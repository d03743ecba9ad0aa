-- Every version, numbered from the newest. A view cannot sample for long series, so all series are
-- numbered second by second, and then offset by their later seconds of that day and later days.
-- No window then holds more rows than a second has microseconds, or the calendar has days.
WITH versions AS (
    SELECT *, bigint(effective_start_date - TIMESTAMP_NTZ '0001-01-01') AS second
    FROM {prefix}retail_prices
), seconds AS (
    SELECT meter_id, currency_code, second, second DIV 86400 AS day, count(*) AS versions
    FROM versions
    GROUP BY ALL
), days AS (
    SELECT meter_id, currency_code, day,
           sum(sum(versions)) OVER (PARTITION BY meter_id, currency_code ORDER BY day DESC)
               - sum(versions) AS in_later_days
    FROM seconds
    GROUP BY meter_id, currency_code, day
), offsets AS (
    SELECT meter_id, currency_code, second,
           sum(versions) OVER (PARTITION BY meter_id, currency_code, day ORDER BY second DESC)
               - versions + in_later_days AS later_versions
    FROM seconds JOIN days USING (meter_id, currency_code, day)
)
SELECT meter_id, currency_code, effective_start_date, retail_price, unit_price, product_name,
       sku_name, service_name, service_family, arm_region_name, location_name, meter_name,
       last_seen_utc,
       later_versions + row_number() OVER (
           PARTITION BY meter_id, currency_code, second ORDER BY effective_start_date DESC)
           AS price_version
FROM versions LEFT JOIN offsets USING (meter_id, currency_code, second)
