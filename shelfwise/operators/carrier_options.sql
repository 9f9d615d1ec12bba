-- Each shipment with the carriers offering its service level and their promised dates.
WITH offers AS (SELECT DISTINCT carrier_id, service_level, avg_delivery_time FROM carriers)
SELECT s.shipment_id, s.service_level, o.carrier_id AS option_carrier_id,
       CAST(COALESCE(o.avg_delivery_time, 3) AS INTEGER) AS promised_days,
       CAST(s.ship_date + CAST(COALESCE(o.avg_delivery_time, 3) AS INTEGER) AS DATE) AS promised_delivery
FROM shipments s LEFT JOIN offers o ON o.service_level = s.service_level
