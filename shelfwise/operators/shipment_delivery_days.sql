-- Transit days, delay days and on-time flag for every shipment.
SELECT shipment_id, carrier_id, service_level,
       CAST(actual_delivery - ship_date AS INTEGER) AS delivery_days,
       CAST(actual_delivery - estimated_delivery AS INTEGER) AS delay_days,
       actual_delivery <= estimated_delivery AS on_time
FROM shipments
