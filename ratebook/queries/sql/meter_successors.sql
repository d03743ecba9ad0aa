-- Every retired series is compared with every first version of its currency, service and region.
WITH versions AS (
    SELECT meter_id, currency_code, effective_start_date AS start, retail_price::DOUBLE AS price,
           lower(rtrim(service_name, ' ')) AS service, lower(rtrim(arm_region_name, ' ')) AS place,
           list_distinct(flatten([
               [name[n:n + 2] FOR n IN range(1, length(name) - 1)]
               FOR name IN [lower(rtrim(coalesce(raw, ''), ' '))
                            FOR raw IN [product_name, sku_name, meter_name]]])) AS grams,
           start = min(start) OVER series AS is_first, start = max(start) OVER series AS is_last,
           max(last_seen_utc) OVER series AS seen
    FROM reissued_prices
    WINDOW series AS (PARTITION BY meter_id, currency_code)
), retired AS (
    SELECT * FROM versions v
    WHERE is_last AND EXISTS (
        FROM succeeded_runs r WHERE r.currency_code = v.currency_code AND started_utc > seen)
), scored AS (
    SELECT gone.meter_id, gone.currency_code, fresh.meter_id AS successor_meter_id,
           round(len(list_intersect(gone.grams, fresh.grams))
                 / greatest(list_unique(gone.grams || fresh.grams), 1)
                 * (least(gone.price, fresh.price) / greatest(gone.price, fresh.price)), 6) AS score
    FROM retired gone JOIN versions fresh
      ON gone.currency_code = fresh.currency_code
     AND gone.service IS NOT DISTINCT FROM fresh.service
     AND gone.place IS NOT DISTINCT FROM fresh.place
    WHERE fresh.is_first AND fresh.start > gone.start AND gone.price > 0 AND fresh.price > 0
      AND fresh.start BETWEEN gone.seen - INTERVAL 366 DAYS AND gone.seen + INTERVAL 366 DAYS
)
SELECT meter_id, currency_code, seen AS last_seen_utc, successor_meter_id, score
FROM retired LEFT JOIN (FROM scored WHERE score >= 0.4) USING (meter_id, currency_code)
QUALIFY row_number() OVER (
    PARTITION BY meter_id, currency_code ORDER BY score DESC, successor_meter_id) = 1
