-- Rows whose status or service level lies outside the allowed values.
SELECT DISTINCT 'carriers' AS table_name, 'service_level' AS "column", carrier_id || '|' || service_level AS row_ref, service_level AS value
FROM carriers WHERE service_level NOT IN ('Standard', 'Express', 'Overnight')
UNION ALL
SELECT 'shipments', 'service_level', shipment_id, service_level
FROM shipments WHERE service_level NOT IN ('Standard', 'Express', 'Overnight')
UNION ALL
SELECT 'order_book', 'order_status', order_id, order_status
FROM order_book WHERE order_status NOT IN ('Pending', 'Shipped', 'Delivered', 'Canceled')
UNION ALL
SELECT 'shipments', 'shipment_status', shipment_id, shipment_status
FROM shipments WHERE shipment_status NOT IN ('In Transit', 'Delivered', 'Delayed')
