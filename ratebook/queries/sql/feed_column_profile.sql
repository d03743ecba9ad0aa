SELECT snapshot_id, column_name, count(*) AS item_count, count(*) - count(value) AS null_count,
       count(*) FILTER (rtrim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS spellings,
       count(DISTINCT lower(rtrim(value, ' '))) AS folded_values,
       max(length(value))::INT AS max_length
FROM staged_raw UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    arm_region_name, product_name, sku_name, service_name, service_family, meter_name))
GROUP BY ALL
