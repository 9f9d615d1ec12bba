-- Rows referring to a customer, product, order, warehouse or carrier that does not exist.
SELECT 'order_book' AS child_table, 'customer_id' AS "column", order_id AS row_ref, customer_id AS value
FROM order_book WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_book', 'product_id', order_id, product_id
FROM order_book WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'stock_snapshot', 'product_id', product_id || '|' || warehouse_id, product_id
FROM stock_snapshot WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'stock_snapshot', 'warehouse_id', product_id || '|' || warehouse_id, warehouse_id
FROM stock_snapshot WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)
UNION ALL
SELECT 'shipments', 'order_id', shipment_id, order_id
FROM shipments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_book WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shipments', 'warehouse_id', shipment_id, warehouse_id
FROM shipments WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses WHERE warehouse_id IS NOT NULL)
UNION ALL
SELECT 'shipments', 'carrier_id', shipment_id, carrier_id
FROM shipments WHERE carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM carriers WHERE carrier_id IS NOT NULL)
