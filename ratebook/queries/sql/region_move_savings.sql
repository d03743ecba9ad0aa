WITH offers AS (
    SELECT meter_id, currency_code, retail_price AS current_price,
           first(meter_id) OVER cheapest AS target_meter_id,
           first(arm_region_name) OVER cheapest AS target_region,
           first(retail_price) OVER cheapest AS target_price
    FROM paid_offers WHERE sku_id IS NOT NULL AND arm_region_name IS NOT NULL
    WINDOW cheapest AS (PARTITION BY sku_id, currency_code ORDER BY retail_price, meter_id)
)
SELECT *, quantity::DOUBLE * (current_price - target_price)::DOUBLE AS saving
FROM (SELECT account_id, meter_id, currency_code, sum(quantity) AS quantity
      FROM (SELECT DISTINCT * FROM meter_usage) GROUP BY ALL)
JOIN offers USING (meter_id, currency_code)
WHERE quantity > 0 AND target_price < current_price
