-- Lines of each raw feed and the number of restock recommendations.
SELECT 'order_feed' AS source, CAST(COUNT(*) AS BIGINT) AS rows FROM order_feed
UNION ALL SELECT 'stock_feed', CAST(COUNT(*) AS BIGINT) FROM stock_feed
UNION ALL SELECT 'shipment_feed', CAST(COUNT(*) AS BIGINT) FROM shipment_feed
UNION ALL SELECT 'restock_recommendations', CAST(COUNT(*) AS BIGINT) FROM (
WITH velocity AS (
    SELECT o.product_id, s.warehouse_id, CAST(SUM(o.quantity) AS DOUBLE) / 30.0 AS v
    FROM order_book o JOIN shipments s ON o.order_id = s.order_id
    WHERE o.order_status IN ('Shipped', 'Delivered')
      AND o.order_date >= DATE '2026-06-30' - INTERVAL 30 DAY
    GROUP BY o.product_id, s.warehouse_id
), shipment_time AS (
    SELECT warehouse_id, AVG(CAST(actual_delivery - ship_date AS DOUBLE)) AS t
    FROM shipments WHERE actual_delivery IS NOT NULL
    GROUP BY warehouse_id
), base AS (
    SELECT i.product_id, i.warehouse_id, i.stock_quantity - i.reserved_quantity AS a,
           COALESCE(velocity.v, 0.1) AS v, COALESCE(NULLIF(shipment_time.t, 0), 5.0) AS t
    FROM stock_snapshot i
    LEFT JOIN velocity ON velocity.product_id = i.product_id AND velocity.warehouse_id = i.warehouse_id
    LEFT JOIN shipment_time ON shipment_time.warehouse_id = i.warehouse_id
), levels AS (
    SELECT *, v * 14 AS safety, v * (t + 7) AS reorder FROM base
), targets AS (
    SELECT *, safety + v * 30 AS target FROM levels WHERE CAST(a AS DOUBLE) <= reorder
)
SELECT product_id, warehouse_id,
       CAST(GREATEST(1, FLOOR(target - a)) AS BIGINT) AS recommended_restock_quantity,
       CAST(a AS BIGINT) AS current_available_stock,
       CAST(printf('%.2f', v) AS DOUBLE) AS sales_velocity_per_day,
       CAST(printf('%.1f', t) AS DOUBLE) AS avg_shipment_time_days,
       CAST(printf('%.1f', reorder) AS DOUBLE) AS reorder_point,
       CAST(printf('%.1f', safety) AS DOUBLE) AS safety_stock,
       CAST(printf('%.1f', target) AS DOUBLE) AS target_stock,
       CAST(printf('%.1f', (reorder - a) / NULLIF(reorder, 0) * 100) AS DOUBLE) AS urgency_score
FROM targets
)
