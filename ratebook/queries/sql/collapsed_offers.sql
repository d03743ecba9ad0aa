SELECT snapshot_id, meter_id, effective_start_date, currency_code, count(*) AS item_count,
       count(DISTINCT (lower(rtrim(price_type, ' ')), lower(rtrim(reservation_term, ' ')),
                       lower(rtrim(arm_region_name, ' ')), sku_id, tier_minimum_units))
           AS offer_count,
       min(retail_price) AS min_price, max(retail_price) AS max_price,
       first(retail_price ORDER BY page_id DESC, chunk DESC, item_pos) AS kept_price
FROM staged_valid GROUP BY ALL HAVING offer_count > 1
