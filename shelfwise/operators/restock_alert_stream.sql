-- Stock updates that take a product at a warehouse down to its reorder point at 2026-06-30, in DuckDB SQL.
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
), changes AS (
    SELECT DISTINCT update_seq, product_id, warehouse_id, stock_quantity - reserved_quantity AS a FROM stock_updates
    UNION ALL
    SELECT DISTINCT NULL, product_id, warehouse_id, stock_quantity - reserved_quantity FROM stock_snapshot
), steps AS (
    SELECT *, LAG(a) OVER (PARTITION BY product_id, warehouse_id ORDER BY update_seq NULLS FIRST) AS before FROM changes
), levels AS (
    SELECT steps.*, COALESCE(velocity.v, 0.1) * (COALESCE(NULLIF(shipment_time.t, 0), 5.0) + 7) AS reorder
    FROM steps LEFT JOIN velocity USING (product_id, warehouse_id) LEFT JOIN shipment_time USING (warehouse_id)
)
SELECT update_seq, product_id, warehouse_id, CAST(a AS BIGINT) AS available_stock,
       CAST(printf('%.1f', reorder) AS DOUBLE) AS reorder_point
FROM levels
WHERE update_seq IS NOT NULL AND a <= reorder AND (before IS NULL OR before > reorder)
