-- Violations of every integrity rule, one row per check, table and rule, zeros included.
WITH rules(check_name, table_name, rule) AS (VALUES
    ('required', 'products', 'product_id'),
    ('required', 'products', 'product_name'),
    ('required', 'products', 'product_category'),
    ('required', 'products', 'unit_price'),
    ('required', 'shoppers', 'customer_id'),
    ('required', 'shoppers', 'customer_name'),
    ('required', 'shoppers', 'email'),
    ('required', 'shoppers', 'registration_date'),
    ('required', 'warehouses', 'warehouse_id'),
    ('required', 'warehouses', 'warehouse_name'),
    ('required', 'warehouses', 'location'),
    ('required', 'warehouses', 'capacity'),
    ('required', 'carriers', 'carrier_id'),
    ('required', 'carriers', 'service_level'),
    ('required', 'carriers', 'avg_delivery_time'),
    ('required', 'order_book', 'order_id'),
    ('required', 'order_book', 'customer_id'),
    ('required', 'order_book', 'product_id'),
    ('required', 'order_book', 'order_date'),
    ('required', 'order_book', 'order_status'),
    ('required', 'order_book', 'quantity'),
    ('required', 'shipments', 'shipment_id'),
    ('required', 'shipments', 'order_id'),
    ('required', 'shipments', 'warehouse_id'),
    ('required', 'shipments', 'carrier_id'),
    ('required', 'shipments', 'service_level'),
    ('required', 'shipments', 'shipment_status'),
    ('required', 'shipments', 'ship_date'),
    ('required', 'shipments', 'estimated_delivery'),
    ('required', 'shipments', 'tracking_number'),
    ('required', 'stock_snapshot', 'product_id'),
    ('required', 'stock_snapshot', 'warehouse_id'),
    ('required', 'stock_snapshot', 'stock_quantity'),
    ('required', 'stock_snapshot', 'reserved_quantity'),
    ('required', 'stock_snapshot', 'last_updated'),
    ('required', 'order_feed', 'line_no'),
    ('required', 'order_feed', 'order_id'),
    ('required', 'order_feed', 'customer_id'),
    ('required', 'order_feed', 'product_id'),
    ('required', 'order_feed', 'order_date'),
    ('required', 'order_feed', 'order_status'),
    ('required', 'order_feed', 'quantity'),
    ('required', 'stock_feed', 'line_no'),
    ('required', 'stock_feed', 'product_id'),
    ('required', 'stock_feed', 'warehouse_id'),
    ('required', 'stock_feed', 'stock_quantity'),
    ('required', 'shipment_feed', 'line_no'),
    ('required', 'shipment_feed', 'shipment_id'),
    ('required', 'shipment_feed', 'order_id'),
    ('required', 'shipment_feed', 'carrier'),
    ('required', 'shipment_feed', 'status'),
    ('duplicate', 'products', 'product_id'),
    ('duplicate', 'shoppers', 'customer_id'),
    ('duplicate', 'shoppers', 'email'),
    ('duplicate', 'warehouses', 'warehouse_id'),
    ('duplicate', 'carriers', 'carrier_id,service_level'),
    ('duplicate', 'order_book', 'order_id'),
    ('duplicate', 'stock_snapshot', 'product_id,warehouse_id'),
    ('duplicate', 'shipments', 'shipment_id'),
    ('duplicate', 'shipments', 'tracking_number'),
    ('enum', 'carriers', 'service_level'),
    ('enum', 'shipments', 'service_level'),
    ('enum', 'order_book', 'order_status'),
    ('enum', 'shipments', 'shipment_status'),
    ('orphan', 'order_book', 'customer_id'),
    ('orphan', 'order_book', 'product_id'),
    ('orphan', 'stock_snapshot', 'product_id'),
    ('orphan', 'stock_snapshot', 'warehouse_id'),
    ('orphan', 'shipments', 'order_id'),
    ('orphan', 'shipments', 'warehouse_id'),
    ('orphan', 'shipments', 'carrier_id'),
    ('date_order', 'shipments', 'shipped_before_ordered'),
    ('date_order', 'shipments', 'estimated_before_shipped'),
    ('date_order', 'shipments', 'delivered_before_shipped')
), counts AS (
    SELECT 'required' AS check_name, source AS table_name, "column" AS rule, COUNT(*) AS n FROM (
WITH parsed_orders AS (
    SELECT line_no, order_id, customer_id, product_id, TRY_CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') OR regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN replace(order_date, 'T', ' ') WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN regexp_replace(order_date, '^(\d{2})/(\d{2})/(\d{4})$', '\3-\1-\2') END AS TIMESTAMP) AS order_date,
           regexp_replace(order_status, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS order_status, quantity
    FROM order_feed
), parsed_stock AS (
    SELECT line_no, product_id, warehouse_id, CASE WHEN regexp_full_match(stock_quantity, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN TRY_CAST(stock_quantity AS DOUBLE) END AS stock_quantity
    FROM stock_feed
), parsed_shipments AS (
    SELECT line_no, shipment_id, order_id, regexp_replace(carrier, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS carrier, regexp_replace(status, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS status
    FROM shipment_feed
)
SELECT 'products' AS source, COALESCE(CAST(product_id AS VARCHAR), '') AS row_ref, 'product_id' AS "column" FROM products WHERE product_id IS NULL
UNION ALL
SELECT 'products' AS source, COALESCE(CAST(product_id AS VARCHAR), '') AS row_ref, 'product_name' AS "column" FROM products WHERE product_name IS NULL
UNION ALL
SELECT 'products' AS source, COALESCE(CAST(product_id AS VARCHAR), '') AS row_ref, 'product_category' AS "column" FROM products WHERE product_category IS NULL
UNION ALL
SELECT 'products' AS source, COALESCE(CAST(product_id AS VARCHAR), '') AS row_ref, 'unit_price' AS "column" FROM products WHERE unit_price IS NULL
UNION ALL
SELECT 'shoppers' AS source, COALESCE(CAST(customer_id AS VARCHAR), '') AS row_ref, 'customer_id' AS "column" FROM shoppers WHERE customer_id IS NULL
UNION ALL
SELECT 'shoppers' AS source, COALESCE(CAST(customer_id AS VARCHAR), '') AS row_ref, 'customer_name' AS "column" FROM shoppers WHERE customer_name IS NULL
UNION ALL
SELECT 'shoppers' AS source, COALESCE(CAST(customer_id AS VARCHAR), '') AS row_ref, 'email' AS "column" FROM shoppers WHERE email IS NULL
UNION ALL
SELECT 'shoppers' AS source, COALESCE(CAST(customer_id AS VARCHAR), '') AS row_ref, 'registration_date' AS "column" FROM shoppers WHERE registration_date IS NULL
UNION ALL
SELECT 'warehouses' AS source, COALESCE(CAST(warehouse_id AS VARCHAR), '') AS row_ref, 'warehouse_id' AS "column" FROM warehouses WHERE warehouse_id IS NULL
UNION ALL
SELECT 'warehouses' AS source, COALESCE(CAST(warehouse_id AS VARCHAR), '') AS row_ref, 'warehouse_name' AS "column" FROM warehouses WHERE warehouse_name IS NULL
UNION ALL
SELECT 'warehouses' AS source, COALESCE(CAST(warehouse_id AS VARCHAR), '') AS row_ref, 'location' AS "column" FROM warehouses WHERE location IS NULL
UNION ALL
SELECT 'warehouses' AS source, COALESCE(CAST(warehouse_id AS VARCHAR), '') AS row_ref, 'capacity' AS "column" FROM warehouses WHERE capacity IS NULL
UNION ALL
SELECT 'carriers' AS source, COALESCE(carrier_id, '') || '|' || COALESCE(service_level, '') AS row_ref, 'carrier_id' AS "column" FROM carriers WHERE carrier_id IS NULL
UNION ALL
SELECT 'carriers' AS source, COALESCE(carrier_id, '') || '|' || COALESCE(service_level, '') AS row_ref, 'service_level' AS "column" FROM carriers WHERE service_level IS NULL
UNION ALL
SELECT 'carriers' AS source, COALESCE(carrier_id, '') || '|' || COALESCE(service_level, '') AS row_ref, 'avg_delivery_time' AS "column" FROM carriers WHERE avg_delivery_time IS NULL
UNION ALL
SELECT 'order_book' AS source, COALESCE(CAST(order_id AS VARCHAR), '') AS row_ref, 'order_id' AS "column" FROM order_book WHERE order_id IS NULL
UNION ALL
SELECT 'order_book' AS source, COALESCE(CAST(order_id AS VARCHAR), '') AS row_ref, 'customer_id' AS "column" FROM order_book WHERE customer_id IS NULL
UNION ALL
SELECT 'order_book' AS source, COALESCE(CAST(order_id AS VARCHAR), '') AS row_ref, 'product_id' AS "column" FROM order_book WHERE product_id IS NULL
UNION ALL
SELECT 'order_book' AS source, COALESCE(CAST(order_id AS VARCHAR), '') AS row_ref, 'order_date' AS "column" FROM order_book WHERE order_date IS NULL
UNION ALL
SELECT 'order_book' AS source, COALESCE(CAST(order_id AS VARCHAR), '') AS row_ref, 'order_status' AS "column" FROM order_book WHERE order_status IS NULL
UNION ALL
SELECT 'order_book' AS source, COALESCE(CAST(order_id AS VARCHAR), '') AS row_ref, 'quantity' AS "column" FROM order_book WHERE quantity IS NULL
UNION ALL
SELECT 'shipments' AS source, COALESCE(CAST(shipment_id AS VARCHAR), '') AS row_ref, 'shipment_id' AS "column" FROM shipments WHERE shipment_id IS NULL
UNION ALL
SELECT 'shipments' AS source, COALESCE(CAST(shipment_id AS VARCHAR), '') AS row_ref, 'order_id' AS "column" FROM shipments WHERE order_id IS NULL
UNION ALL
SELECT 'shipments' AS source, COALESCE(CAST(shipment_id AS VARCHAR), '') AS row_ref, 'warehouse_id' AS "column" FROM shipments WHERE warehouse_id IS NULL
UNION ALL
SELECT 'shipments' AS source, COALESCE(CAST(shipment_id AS VARCHAR), '') AS row_ref, 'carrier_id' AS "column" FROM shipments WHERE carrier_id IS NULL
UNION ALL
SELECT 'shipments' AS source, COALESCE(CAST(shipment_id AS VARCHAR), '') AS row_ref, 'service_level' AS "column" FROM shipments WHERE service_level IS NULL
UNION ALL
SELECT 'shipments' AS source, COALESCE(CAST(shipment_id AS VARCHAR), '') AS row_ref, 'shipment_status' AS "column" FROM shipments WHERE shipment_status IS NULL
UNION ALL
SELECT 'shipments' AS source, COALESCE(CAST(shipment_id AS VARCHAR), '') AS row_ref, 'ship_date' AS "column" FROM shipments WHERE ship_date IS NULL
UNION ALL
SELECT 'shipments' AS source, COALESCE(CAST(shipment_id AS VARCHAR), '') AS row_ref, 'estimated_delivery' AS "column" FROM shipments WHERE estimated_delivery IS NULL
UNION ALL
SELECT 'shipments' AS source, COALESCE(CAST(shipment_id AS VARCHAR), '') AS row_ref, 'tracking_number' AS "column" FROM shipments WHERE tracking_number IS NULL
UNION ALL
SELECT 'stock_snapshot' AS source, COALESCE(product_id, '') || '|' || COALESCE(warehouse_id, '') AS row_ref, 'product_id' AS "column" FROM stock_snapshot WHERE product_id IS NULL
UNION ALL
SELECT 'stock_snapshot' AS source, COALESCE(product_id, '') || '|' || COALESCE(warehouse_id, '') AS row_ref, 'warehouse_id' AS "column" FROM stock_snapshot WHERE warehouse_id IS NULL
UNION ALL
SELECT 'stock_snapshot' AS source, COALESCE(product_id, '') || '|' || COALESCE(warehouse_id, '') AS row_ref, 'stock_quantity' AS "column" FROM stock_snapshot WHERE stock_quantity IS NULL
UNION ALL
SELECT 'stock_snapshot' AS source, COALESCE(product_id, '') || '|' || COALESCE(warehouse_id, '') AS row_ref, 'reserved_quantity' AS "column" FROM stock_snapshot WHERE reserved_quantity IS NULL
UNION ALL
SELECT 'stock_snapshot' AS source, COALESCE(product_id, '') || '|' || COALESCE(warehouse_id, '') AS row_ref, 'last_updated' AS "column" FROM stock_snapshot WHERE last_updated IS NULL
UNION ALL
SELECT 'order_feed', CAST(line_no AS VARCHAR), 'line_no' FROM parsed_orders WHERE line_no IS NULL
UNION ALL
SELECT 'order_feed', CAST(line_no AS VARCHAR), 'order_id' FROM parsed_orders WHERE order_id IS NULL
UNION ALL
SELECT 'order_feed', CAST(line_no AS VARCHAR), 'customer_id' FROM parsed_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'order_feed', CAST(line_no AS VARCHAR), 'product_id' FROM parsed_orders WHERE product_id IS NULL
UNION ALL
SELECT 'order_feed', CAST(line_no AS VARCHAR), 'order_date' FROM parsed_orders WHERE order_date IS NULL
UNION ALL
SELECT 'order_feed', CAST(line_no AS VARCHAR), 'order_status' FROM parsed_orders WHERE (order_status IS NULL OR order_status = '')
UNION ALL
SELECT 'order_feed', CAST(line_no AS VARCHAR), 'quantity' FROM parsed_orders WHERE quantity IS NULL
UNION ALL
SELECT 'stock_feed', CAST(line_no AS VARCHAR), 'line_no' FROM parsed_stock WHERE line_no IS NULL
UNION ALL
SELECT 'stock_feed', CAST(line_no AS VARCHAR), 'product_id' FROM parsed_stock WHERE product_id IS NULL
UNION ALL
SELECT 'stock_feed', CAST(line_no AS VARCHAR), 'warehouse_id' FROM parsed_stock WHERE warehouse_id IS NULL
UNION ALL
SELECT 'stock_feed', CAST(line_no AS VARCHAR), 'stock_quantity' FROM parsed_stock WHERE stock_quantity IS NULL
UNION ALL
SELECT 'shipment_feed', CAST(line_no AS VARCHAR), 'line_no' FROM parsed_shipments WHERE line_no IS NULL
UNION ALL
SELECT 'shipment_feed', CAST(line_no AS VARCHAR), 'shipment_id' FROM parsed_shipments WHERE shipment_id IS NULL
UNION ALL
SELECT 'shipment_feed', CAST(line_no AS VARCHAR), 'order_id' FROM parsed_shipments WHERE order_id IS NULL
UNION ALL
SELECT 'shipment_feed', CAST(line_no AS VARCHAR), 'carrier' FROM parsed_shipments WHERE (carrier IS NULL OR carrier = '')
UNION ALL
SELECT 'shipment_feed', CAST(line_no AS VARCHAR), 'status' FROM parsed_shipments WHERE (status IS NULL OR status = '')
    ) GROUP BY source, "column"
    UNION ALL
    SELECT 'duplicate', table_name, rule, COUNT(*) FROM (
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
    ) GROUP BY table_name, rule
    UNION ALL
    SELECT 'enum', table_name, "column", COUNT(*) FROM (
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
    ) GROUP BY table_name, "column"
    UNION ALL
    SELECT 'orphan', child_table, "column", COUNT(*) FROM (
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
    ) GROUP BY child_table, "column"
    UNION ALL
    SELECT 'date_order', 'shipments', rule, COUNT(*) FROM (
SELECT s.shipment_id, 'shipped_before_ordered' AS rule
FROM shipments s JOIN order_book o ON o.order_id = s.order_id WHERE s.ship_date < o.order_date
UNION ALL
SELECT shipment_id, 'estimated_before_shipped' FROM shipments WHERE estimated_delivery < ship_date
UNION ALL
SELECT shipment_id, 'delivered_before_shipped' FROM shipments WHERE actual_delivery < ship_date
    ) GROUP BY rule
)
SELECT r.check_name AS "check", r.table_name, r.rule, CAST(COALESCE(c.n, 0) AS BIGINT) AS violations
FROM rules r LEFT JOIN counts c
  ON c.check_name = r.check_name AND c.table_name = r.table_name AND c.rule = r.rule
