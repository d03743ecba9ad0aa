SELECT min(category) AS name, sum(meter_count)::BIGINT AS total_meters, avg(avg_price) AS avg_price,
       list(struct_pack(l.name, meter_count, l.avg_price, min_price, max_price)
            ORDER BY lower(rtrim(l.name, ' ')), family IS NULL, sku IS NULL) AS sku_families
FROM tree_leaves l GROUP BY lower(rtrim(category, ' '))
