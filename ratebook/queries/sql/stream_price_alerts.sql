SELECT DISTINCT meter_id, i.effective_start_date, currency_code, i.retail_price AS new_price,
       p.retail_price AS stored_price,
       (new_price - stored_price)::DOUBLE / stored_price::DOUBLE AS change_ratio
FROM staged_valid i JOIN paid_offers p USING (meter_id, currency_code)
WHERE lower(rtrim(i.price_type, ' ')) = 'consumption' AND coalesce(i.tier_minimum_units, 0) = 0
  AND i.effective_start_date >= p.effective_start_date
  AND 10 * abs(i.retail_price - p.retail_price) >= p.retail_price
