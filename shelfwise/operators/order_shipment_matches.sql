-- Cleaned orders joined to their cleaned shipments, labelled Match or Mismatch.
WITH parsed_orders AS (
    SELECT line_no, order_id, customer_id, product_id, TRY_CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') OR regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN replace(order_date, 'T', ' ') WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN regexp_replace(order_date, '^(\d{2})/(\d{2})/(\d{4})$', '\3-\1-\2') END AS TIMESTAMP) AS order_date,
           regexp_replace(order_status, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS order_status, quantity
    FROM order_feed
), clean_orders AS (
    SELECT line_no, order_id, customer_id, product_id, order_date,
           CASE WHEN order_status IN ('Pending', 'Shipped', 'Delivered', 'Canceled') THEN order_status ELSE 'Unknown' END AS order_status,
           quantity
    FROM parsed_orders
    QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY line_no) = 1
), clean_orders_dated AS (
    SELECT * FROM clean_orders WHERE order_date IS NOT NULL AND CAST(order_date AS DATE) <= DATE '2026-06-30'
), parsed_shipments AS (
    SELECT line_no, shipment_id, order_id, regexp_replace(carrier, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS carrier, regexp_replace(status, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS status
    FROM shipment_feed
), clean_shipments AS (
    SELECT line_no, shipment_id, order_id,
           CASE WHEN carrier IS NULL OR carrier = '' THEN 'Unknown' ELSE carrier END AS carrier,
           CASE WHEN status IN ('In Transit', 'Delivered', 'Delayed') THEN status ELSE 'Unknown' END AS status
    FROM parsed_shipments
    QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY line_no) = 1
), pairs AS (
    SELECT o.line_no AS order_line_no, o.order_id, o.order_status, s.line_no AS shipment_line_no, s.shipment_id, s.status,
           CASE WHEN o.order_status = s.status THEN 'Match' ELSE 'Mismatch' END AS match_status, o.product_id
    FROM clean_orders_dated o LEFT JOIN clean_shipments s ON s.order_id = o.order_id
)
SELECT order_line_no, order_id, order_status, shipment_line_no, shipment_id, status, match_status FROM pairs
