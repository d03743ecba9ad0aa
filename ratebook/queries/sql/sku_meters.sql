SELECT meter_id, meter_name, product_name, service_name, arm_region_name AS region,
       retail_price::DOUBLE AS price, unit_of_measure AS unit
FROM paid_offers WHERE currency_code = 'USD' AND sku = 'k4 g2' ORDER BY price DESC
