-- Raw feed lines removed by cleaning, with the first reason that applies.
WITH parsed_orders AS (
    SELECT line_no, order_id, customer_id, product_id, TRY_CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}') OR regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN replace(order_date, 'T', ' ') WHEN regexp_full_match(order_date, '\d{2}/\d{2}/\d{4}') THEN regexp_replace(order_date, '^(\d{2})/(\d{2})/(\d{4})$', '\3-\1-\2') END AS TIMESTAMP) AS order_date,
           regexp_replace(order_status, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS order_status, quantity
    FROM order_feed
), orders_flagged AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY line_no) = 1 AS is_first FROM parsed_orders
)
SELECT 'order_feed' AS feed, line_no,
       CASE WHEN NOT is_first THEN 'duplicate' WHEN order_date IS NULL THEN 'bad_date' ELSE 'future_date' END AS reason
FROM orders_flagged WHERE NOT is_first OR order_date IS NULL OR CAST(order_date AS DATE) > DATE '2026-06-30'
UNION ALL
SELECT 'stock_feed', line_no, 'duplicate' FROM stock_feed
QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id ORDER BY line_no) > 1
UNION ALL
SELECT 'shipment_feed', line_no, 'duplicate' FROM shipment_feed
QUALIFY ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY line_no) > 1
