-- Values of primary keys and unique columns held by more than one row.
SELECT 'products' AS table_name, 'product_id' AS rule, product_id AS value, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shoppers', 'customer_id', customer_id, CAST(COUNT(*) AS BIGINT) FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shoppers', 'email', email, CAST(COUNT(*) AS BIGINT) FROM shoppers WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'warehouses', 'warehouse_id', warehouse_id, CAST(COUNT(*) AS BIGINT) FROM warehouses WHERE warehouse_id IS NOT NULL GROUP BY warehouse_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'carriers', 'carrier_id,service_level', carrier_id || '|' || service_level, CAST(COUNT(*) AS BIGINT)
FROM carriers WHERE carrier_id IS NOT NULL AND service_level IS NOT NULL GROUP BY carrier_id, service_level HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_book', 'order_id', order_id, CAST(COUNT(*) AS BIGINT) FROM order_book WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stock_snapshot', 'product_id,warehouse_id', product_id || '|' || warehouse_id, CAST(COUNT(*) AS BIGINT)
FROM stock_snapshot WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY product_id, warehouse_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shipments', 'shipment_id', shipment_id, CAST(COUNT(*) AS BIGINT) FROM shipments WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'shipments', 'tracking_number', tracking_number, CAST(COUNT(*) AS BIGINT) FROM shipments WHERE tracking_number IS NOT NULL GROUP BY tracking_number HAVING COUNT(*) > 1
