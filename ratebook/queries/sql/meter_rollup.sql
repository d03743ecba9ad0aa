SELECT (3 - bit_count(grouping(family, service, region_key)))::INT AS depth,
       family AS service_family, service AS service_name, region_key AS arm_region_name,
       count(DISTINCT meter_id) AS meter_count
FROM named_prices
GROUP BY ROLLUP (family, service, region_key) HAVING count(*) > 0
