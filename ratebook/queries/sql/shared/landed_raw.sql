-- The items of the readable pages, as they were sent.
SELECT page_id, item_pos, snapshot_id, currency_code, fetched_utc,
       item ->> 'meterId' AS meter_id,
       item ->> 'effectiveStartDate' AS effective_start_date,
       item ->> 'retailPrice' AS retail_price,
       item ->> 'unitPrice' AS unit_price,
       item ->> 'unitOfMeasure' AS unit_of_measure,
       item ->> 'armRegionName' AS arm_region_name,
       item ->> 'location' AS location_name,
       item ->> 'productId' AS product_id,
       item ->> 'productName' AS product_name,
       item ->> 'skuId' AS sku_id,
       item ->> 'skuName' AS sku_name,
       item ->> 'serviceId' AS service_id,
       item ->> 'serviceName' AS service_name,
       item ->> 'serviceFamily' AS service_family,
       item ->> 'meterName' AS meter_name,
       item ->> 'armSkuName' AS arm_sku_name,
       item ->> 'reservationTerm' AS reservation_term,
       item ->> 'type' AS price_type,
       (item ->> 'isPrimaryMeterRegion')::BOOLEAN AS is_primary_meter_region,
       item ->> 'tierMinimumUnits' AS tier_minimum_units,
       item ->> 'availabilityId' AS availability_id
FROM (SELECT * EXCLUDE (items), unnest(items) AS item,
             (generate_subscripts(items, 1) - 1)::INT AS item_pos
      FROM landed_pages)
