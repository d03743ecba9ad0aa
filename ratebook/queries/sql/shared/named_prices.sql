-- The prices with their names folded.
SELECT *, lower(rtrim(service_family, ' ')) AS family, lower(rtrim(service_name, ' ')) AS service,
       lower(rtrim(sku_name, ' ')) AS sku, lower(rtrim(arm_region_name, ' ')) AS region_key
FROM retail_prices
