-- Count of each defect in the three raw feeds before any repair.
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
SELECT 'order_feed' AS feed, 'rows' AS "check", CAST(NULL AS VARCHAR) AS "column", CAST(COUNT(*) AS BIGINT) AS lines FROM parsed_orders
UNION ALL
SELECT 'order_feed', 'null', 'line_no', CAST(COUNT_IF(line_no IS NULL) AS BIGINT) FROM parsed_orders
UNION ALL
SELECT 'order_feed', 'null', 'order_id', CAST(COUNT_IF(order_id IS NULL) AS BIGINT) FROM parsed_orders
UNION ALL
SELECT 'order_feed', 'null', 'customer_id', CAST(COUNT_IF(customer_id IS NULL) AS BIGINT) FROM parsed_orders
UNION ALL
SELECT 'order_feed', 'null', 'product_id', CAST(COUNT_IF(product_id IS NULL) AS BIGINT) FROM parsed_orders
UNION ALL
SELECT 'order_feed', 'null', 'order_date', CAST(COUNT_IF(order_date IS NULL) AS BIGINT) FROM parsed_orders
UNION ALL
SELECT 'order_feed', 'null', 'order_status', CAST(COUNT_IF(order_status IS NULL) AS BIGINT) FROM parsed_orders
UNION ALL
SELECT 'order_feed', 'null', 'quantity', CAST(COUNT_IF(quantity IS NULL) AS BIGINT) FROM parsed_orders
UNION ALL
SELECT 'order_feed', 'duplicate_key', NULL, CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM parsed_orders GROUP BY order_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'order_feed', 'invalid_status', NULL, CAST(COUNT_IF(NOT COALESCE(order_status IN ('Pending', 'Shipped', 'Delivered', 'Canceled'), FALSE)) AS BIGINT) FROM parsed_orders
UNION ALL
SELECT 'order_feed', 'future_date', NULL, CAST(COUNT_IF(CAST(order_date AS DATE) > DATE '2026-06-30') AS BIGINT) FROM parsed_orders
UNION ALL
SELECT 'stock_feed', 'rows', NULL, CAST(COUNT(*) AS BIGINT) FROM parsed_stock
UNION ALL
SELECT 'stock_feed', 'null', 'line_no', CAST(COUNT_IF(line_no IS NULL) AS BIGINT) FROM parsed_stock
UNION ALL
SELECT 'stock_feed', 'null', 'product_id', CAST(COUNT_IF(product_id IS NULL) AS BIGINT) FROM parsed_stock
UNION ALL
SELECT 'stock_feed', 'null', 'warehouse_id', CAST(COUNT_IF(warehouse_id IS NULL) AS BIGINT) FROM parsed_stock
UNION ALL
SELECT 'stock_feed', 'null', 'stock_quantity', CAST(COUNT_IF(stock_quantity IS NULL) AS BIGINT) FROM parsed_stock
UNION ALL
SELECT 'stock_feed', 'duplicate_key', NULL, CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM parsed_stock GROUP BY product_id, warehouse_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'stock_feed', 'negative_stock', NULL, CAST(COUNT_IF(stock_quantity < 0) AS BIGINT) FROM parsed_stock
UNION ALL
SELECT 'stock_feed', 'non_integer_stock', NULL, CAST(COUNT_IF(stock_quantity IS NULL OR stock_quantity <> floor(stock_quantity)) AS BIGINT) FROM parsed_stock
UNION ALL
SELECT 'shipment_feed', 'rows', NULL, CAST(COUNT(*) AS BIGINT) FROM parsed_shipments
UNION ALL
SELECT 'shipment_feed', 'null', 'line_no', CAST(COUNT_IF(line_no IS NULL) AS BIGINT) FROM parsed_shipments
UNION ALL
SELECT 'shipment_feed', 'null', 'shipment_id', CAST(COUNT_IF(shipment_id IS NULL) AS BIGINT) FROM parsed_shipments
UNION ALL
SELECT 'shipment_feed', 'null', 'order_id', CAST(COUNT_IF(order_id IS NULL) AS BIGINT) FROM parsed_shipments
UNION ALL
SELECT 'shipment_feed', 'null', 'carrier', CAST(COUNT_IF(carrier IS NULL) AS BIGINT) FROM parsed_shipments
UNION ALL
SELECT 'shipment_feed', 'null', 'status', CAST(COUNT_IF(status IS NULL) AS BIGINT) FROM parsed_shipments
UNION ALL
SELECT 'shipment_feed', 'duplicate_key', NULL, CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM (SELECT COUNT(*) AS n FROM parsed_shipments GROUP BY shipment_id HAVING COUNT(*) > 1)
UNION ALL
SELECT 'shipment_feed', 'invalid_status', NULL, CAST(COUNT_IF(NOT COALESCE(status IN ('In Transit', 'Delivered', 'Delayed'), FALSE)) AS BIGINT) FROM parsed_shipments
UNION ALL
SELECT 'shipment_feed', 'blank_carrier', NULL, CAST(COUNT_IF(carrier IS NULL OR carrier = '') AS BIGINT) FROM parsed_shipments
