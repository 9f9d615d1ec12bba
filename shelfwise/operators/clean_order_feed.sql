-- Cleaned order feed at 2026-06-30: first line per order, status repaired, valid past dates.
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
)
SELECT * FROM clean_orders_dated
