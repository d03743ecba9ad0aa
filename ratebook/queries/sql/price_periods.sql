WITH stretches AS (
    SELECT *, sum((previous_start_date IS NULL OR old_price IS DISTINCT FROM retail_price)::INT)
               OVER (PARTITION BY meter_id, currency_code ORDER BY effective_start_date) AS stretch
    FROM price_steps
)
SELECT meter_id, currency_code, min(effective_start_date) AS valid_from,
       lead(valid_from) OVER (PARTITION BY meter_id, currency_code ORDER BY stretch) AS valid_to,
       retail_price, count(*) AS versions
FROM stretches GROUP BY meter_id, currency_code, stretch, retail_price
