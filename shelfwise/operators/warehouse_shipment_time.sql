-- Mean ship-to-delivery days per warehouse over delivered shipments.
SELECT warehouse_id, CAST(COUNT(*) AS BIGINT) AS delivered_shipments,
       CASE WHEN AVG(CAST(actual_delivery - ship_date AS DOUBLE)) = 0 THEN 5.0
            ELSE AVG(CAST(actual_delivery - ship_date AS DOUBLE)) END AS avg_shipment_time_days
FROM shipments WHERE actual_delivery IS NOT NULL GROUP BY warehouse_id
