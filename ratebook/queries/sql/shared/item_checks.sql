-- The rows of raw_items, typed, with the list of their problems.
SELECT page_id, item_pos, snapshot_id, lower(rtrim(meter_id, ' ')) AS meter_id,
       start AS effective_start_date, currency_code, retail AS retail_price, unit AS unit_price,
       unit_of_measure, arm_region_name, location_name, product_id, product_name, sku_id, sku_name,
       service_id, service_name, service_family, meter_name, arm_sku_name, reservation_term,
       price_type, coalesce(is_primary_meter_region, false) AS is_primary_meter_region,
       tier AS tier_minimum_units, availability_id, fetched_utc, item_pos // 90 AS chunk,
       list_filter([
           if(r.meter_id IS NULL, ['meter_id', 'missing'], NULL),
           if(start IS NULL, ['effective_start_date',
                              if(r.effective_start_date IS NULL, 'missing', 'bad_date')], NULL),
           if(retail IS NULL AND r.retail_price IS NOT NULL, ['retail_price', 'bad_number'], NULL),
           if(unit IS NULL AND r.unit_price IS NOT NULL, ['unit_price', 'bad_number'], NULL),
           if(tier IS NULL AND r.tier_minimum_units IS NOT NULL,
              ['tier_minimum_units', 'bad_number'], NULL),
           if(length(rtrim(r.meter_id, ' ')) > 100, ['meter_id', 'too_long'], NULL),
           if(length(rtrim(r.unit_of_measure, ' ')) > 100, ['unit_of_measure', 'too_long'], NULL),
           if(length(rtrim(r.arm_region_name, ' ')) > 200, ['arm_region_name', 'too_long'], NULL),
           if(length(rtrim(r.location_name, ' ')) > 200, ['location_name', 'too_long'], NULL),
           if(length(rtrim(r.product_id, ' ')) > 100, ['product_id', 'too_long'], NULL),
           if(length(rtrim(r.product_name, ' ')) > 500, ['product_name', 'too_long'], NULL),
           if(length(rtrim(r.sku_id, ' ')) > 200, ['sku_id', 'too_long'], NULL),
           if(length(rtrim(r.sku_name, ' ')) > 200, ['sku_name', 'too_long'], NULL),
           if(length(rtrim(r.service_id, ' ')) > 100, ['service_id', 'too_long'], NULL),
           if(length(rtrim(r.service_name, ' ')) > 200, ['service_name', 'too_long'], NULL),
           if(length(rtrim(r.service_family, ' ')) > 200, ['service_family', 'too_long'], NULL),
           if(length(rtrim(r.meter_name, ' ')) > 300, ['meter_name', 'too_long'], NULL),
           if(length(rtrim(r.arm_sku_name, ' ')) > 200, ['arm_sku_name', 'too_long'], NULL),
           if(length(rtrim(r.reservation_term, ' ')) > 50, ['reservation_term', 'too_long'], NULL),
           if(length(rtrim(r.price_type, ' ')) > 50, ['price_type', 'too_long'], NULL),
           if(length(rtrim(r.availability_id, ' ')) > 100, ['availability_id', 'too_long'], NULL)
       ], lambda found: found IS NOT NULL) AS problems,
       len(problems) = 0 AS is_valid
FROM (
    SELECT *,
           if(regexp_full_match(effective_start_date,
                  '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'),
              try_cast(regexp_extract(effective_start_date, '^.{10}(T.{8}(\.\d{1,6})?)?')
                       AS TIMESTAMP), NULL) AS start,
           if(regexp_full_match(retail_price, '-?\d+(\.\d+)?([eE][+-]?\d+)?'),
              try_cast(retail_price AS DECIMAL(38, 10)), NULL) AS retail,
           if(regexp_full_match(unit_price, '-?\d+(\.\d+)?([eE][+-]?\d+)?'),
              try_cast(unit_price AS DECIMAL(38, 10)), NULL) AS unit,
           if(regexp_full_match(tier_minimum_units, '-?\d+(\.\d+)?([eE][+-]?\d+)?'),
              try_cast(tier_minimum_units AS DECIMAL(38, 10)), NULL) AS tier
    FROM raw_items
) r
