WITH tokenized AS (
    SELECT search_id, coalesce(upper(rtrim(currency_code, ' ')), 'USD') AS currency_code,
           coalesce(max_rows, 50) AS max_rows,
           regexp_extract_all(lower(search_text), '(?s)\[[^\]]*\]|.') AS tokens
    FROM price_searches WHERE search_text != ''
), patterns AS (
    SELECT *, '(?s)' || array_to_string(list_transform(tokens, lambda t:
               CASE WHEN t = '%' THEN '.*' WHEN t = '_' THEN '.'
                    WHEN length(t) = 1 THEN printf('\x{%x}', unicode(t))
                    ELSE '[' || replace(replace(t[2:], '\', '\\'), '[', '\[') END), '') AS pattern
    FROM tokenized WHERE NOT list_contains(tokens, '[')
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id
                          ORDER BY retail_price DESC NULLS LAST, meter_id)::INT AS hit_rank,
       meter_id, retail_price
FROM patterns JOIN newest_prices USING (currency_code)
WHERE regexp_matches(lower(product_name), pattern) OR regexp_matches(lower(sku_name), pattern)
   OR regexp_matches(lower(service_name), pattern) OR regexp_matches(lower(meter_name), pattern)
QUALIFY hit_rank <= max_rows
