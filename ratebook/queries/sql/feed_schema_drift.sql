WITH members AS (
    SELECT snapshot_id, unnest(json_keys(item)) AS member_name,
           unnest(json_type(item, '$.*')) AS json_type
    FROM (SELECT snapshot_id, unnest(items) AS item FROM landed_pages)
)
SELECT snapshot_id, member_name,
       CASE WHEN json_type = 'VARCHAR' THEN 'string'
            WHEN json_type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(json_type)
            ELSE 'number' END AS json_kind,
       count(*) AS item_count,
       member_name IN (
           'meterId', 'effectiveStartDate', 'retailPrice', 'unitPrice', 'unitOfMeasure',
           'armRegionName', 'location', 'productId', 'productName', 'skuId', 'skuName', 'serviceId',
           'serviceName', 'serviceFamily', 'meterName', 'armSkuName', 'reservationTerm', 'type',
           'isPrimaryMeterRegion', 'tierMinimumUnits', 'availabilityId') AS is_stored
FROM members GROUP BY ALL
