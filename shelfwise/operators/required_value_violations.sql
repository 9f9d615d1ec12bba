-- Rows lacking a value the data model requires, in the entity tables and the parsed feeds.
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
