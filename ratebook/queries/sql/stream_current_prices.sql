SELECT meter_id, currency_code, effective_start_date, retail_price, snapshot_id
FROM (FROM staged_winners UNION ALL BY NAME FROM retail_prices)
QUALIFY row_number() OVER (PARTITION BY meter_id, currency_code
                           ORDER BY effective_start_date DESC, snapshot_id DESC NULLS LAST) = 1
