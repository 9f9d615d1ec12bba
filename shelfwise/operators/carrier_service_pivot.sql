-- Delivered shipments per carrier in fixed Express, Standard and Overnight columns.
SELECT carrier_id,
       CAST(COUNT_IF(service_level = 'Express') AS BIGINT) AS "Express",
       CAST(COUNT_IF(service_level = 'Standard') AS BIGINT) AS "Standard",
       CAST(COUNT_IF(service_level = 'Overnight') AS BIGINT) AS "Overnight"
FROM shipments WHERE actual_delivery IS NOT NULL
GROUP BY carrier_id
