-- Every line of a key repeated within its feed, with copies and first-line flag.
WITH lines AS (
    SELECT 'order_feed' AS feed, line_no, COUNT(*) OVER (PARTITION BY order_id) AS copies,
           line_no = MIN(line_no) OVER (PARTITION BY order_id) AS is_first FROM order_feed
    UNION ALL
    SELECT 'stock_feed', line_no, COUNT(*) OVER (PARTITION BY product_id, warehouse_id),
           line_no = MIN(line_no) OVER (PARTITION BY product_id, warehouse_id) FROM stock_feed
    UNION ALL
    SELECT 'shipment_feed', line_no, COUNT(*) OVER (PARTITION BY shipment_id),
           line_no = MIN(line_no) OVER (PARTITION BY shipment_id) FROM shipment_feed
)
SELECT feed, line_no, CAST(copies AS BIGINT) AS copies, is_first FROM lines WHERE copies > 1
