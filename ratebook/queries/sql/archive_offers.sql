WITH timeline AS (
    SELECT *, row_number() OVER (PARTITION BY currency_code ORDER BY snapshot_id) AS step
    FROM (SELECT DISTINCT currency_code, snapshot_id FROM listed_offers)
), steps AS (
    SELECT struct_pack(meter_id, effective_start_date, currency_code, price_type, reservation_term,
                       arm_region_name, sku_id, tier_minimum_units) AS offer,
           snapshot_id, retail_price, step
    FROM listed_offers JOIN timeline USING (currency_code, snapshot_id)
), stretches AS (
    SELECT offer, retail_price, min(snapshot_id) AS from_snapshot_id, max(step) + 1 AS next_step
    FROM (SELECT *, step - row_number() OVER (PARTITION BY offer, retail_price ORDER BY step) AS run
          FROM steps)
    GROUP BY offer, retail_price, run
)
SELECT unnest(s.offer), from_snapshot_id, t.snapshot_id AS to_snapshot_id, s.retail_price,
       CASE WHEN later.step IS NOT NULL THEN 'repriced'
            WHEN t.step IS NOT NULL THEN 'unlisted' END AS end_reason
FROM stretches s
LEFT JOIN timeline t ON t.currency_code = s.offer.currency_code AND t.step = s.next_step
LEFT JOIN steps later ON later.offer IS NOT DISTINCT FROM s.offer AND later.step = s.next_step
