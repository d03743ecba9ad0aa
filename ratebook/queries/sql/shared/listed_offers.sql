-- The price of every offer in every staged snapshot.
SELECT meter_id, effective_start_date, currency_code, kind AS price_type, term AS reservation_term,
       place AS arm_region_name, sku_id, tier_minimum_units, snapshot_id, retail_price
FROM (SELECT *, lower(rtrim(price_type, ' ')) AS kind, lower(rtrim(reservation_term, ' ')) AS term,
             lower(rtrim(arm_region_name, ' ')) AS place
      FROM staged_valid)
QUALIFY row_number() OVER (
    PARTITION BY meter_id, effective_start_date, currency_code, kind, term, place, sku_id,
                 tier_minimum_units, snapshot_id
    ORDER BY page_id DESC, chunk DESC, item_pos) = 1
