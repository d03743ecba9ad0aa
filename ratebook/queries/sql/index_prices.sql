SELECT lookup_name, meter_id, effective_start_date, currency_code, retail_price, unit_price,
       arm_region_name, service_family, service_name, product_name, sku_name
FROM (
    SELECT *, unnest([
        if(region_key = 'brisnanorth', 'region', NULL),
        if(family = 'compute' AND service = 'virtual machines', 'service', NULL),
        if(lower(rtrim(product_name, ' ')) = 'virtual machines spare capacity', 'product', NULL),
        if(sku = 'k4 g2', 'sku', NULL),
        if(effective_start_date >= '2025-03-01' AND effective_start_date < '2025-04-01',
           'start_date', NULL)]) AS lookup_name
    FROM named_prices
)
WHERE lookup_name IS NOT NULL
