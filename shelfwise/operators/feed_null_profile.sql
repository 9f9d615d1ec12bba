-- Missing values per column of each raw feed after parsing.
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
SELECT 'order_feed' AS feed, column_name AS "column", CAST(nulls AS BIGINT) AS nulls FROM (
    SELECT COUNT_IF(line_no IS NULL) AS line_no, COUNT_IF(order_id IS NULL) AS order_id,
           COUNT_IF(customer_id IS NULL) AS customer_id, COUNT_IF(product_id IS NULL) AS product_id,
           COUNT_IF(order_date IS NULL) AS order_date, COUNT_IF(order_status IS NULL) AS order_status,
           COUNT_IF(quantity IS NULL) AS quantity FROM parsed_orders
) UNPIVOT (nulls FOR column_name IN (line_no, order_id, customer_id, product_id, order_date, order_status, quantity))
UNION ALL
SELECT 'stock_feed', column_name, CAST(nulls AS BIGINT) FROM (
    SELECT COUNT_IF(line_no IS NULL) AS line_no, COUNT_IF(product_id IS NULL) AS product_id,
           COUNT_IF(warehouse_id IS NULL) AS warehouse_id, COUNT_IF(stock_quantity IS NULL) AS stock_quantity
    FROM parsed_stock
) UNPIVOT (nulls FOR column_name IN (line_no, product_id, warehouse_id, stock_quantity))
UNION ALL
SELECT 'shipment_feed', column_name, CAST(nulls AS BIGINT) FROM (
    SELECT COUNT_IF(line_no IS NULL) AS line_no, COUNT_IF(shipment_id IS NULL) AS shipment_id,
           COUNT_IF(order_id IS NULL) AS order_id, COUNT_IF(carrier IS NULL) AS carrier, COUNT_IF(status IS NULL) AS status
    FROM parsed_shipments
) UNPIVOT (nulls FOR column_name IN (line_no, shipment_id, order_id, carrier, status))
