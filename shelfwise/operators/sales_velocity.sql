-- Units sold per day over 30 days per product and shipping warehouse.
SELECT o.product_id, s.warehouse_id, CAST(SUM(o.quantity) AS BIGINT) AS total_sold,
       CAST(SUM(o.quantity) AS DOUBLE) / 30.0 AS sales_velocity_per_day
FROM order_book o JOIN shipments s ON s.order_id = o.order_id
WHERE o.order_status IN ('Shipped', 'Delivered') AND o.order_date >= DATE '2026-06-30' - INTERVAL 30 DAY
GROUP BY o.product_id, s.warehouse_id
