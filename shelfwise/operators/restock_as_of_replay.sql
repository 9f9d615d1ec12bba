-- Restock recommendations recomputed at 2026-06-30 and each of the 12 weekly dates before it.
WITH dates AS (
    SELECT CAST(DATE '2026-06-30' - INTERVAL (7 * i) DAY AS DATE) AS as_of FROM range(13) t(i)
), velocity AS (
    SELECT d.as_of, o.product_id, s.warehouse_id, CAST(SUM(o.quantity) AS DOUBLE) / 30.0 AS v
    FROM dates d
    JOIN order_book o ON o.order_date <= d.as_of AND o.order_date >= d.as_of - INTERVAL 30 DAY
    JOIN shipments s ON s.order_id = o.order_id
    WHERE o.order_status IN ('Shipped', 'Delivered')
    GROUP BY d.as_of, o.product_id, s.warehouse_id
), shipment_time AS (
    SELECT d.as_of, s.warehouse_id, AVG(CAST(s.actual_delivery - s.ship_date AS DOUBLE)) AS t
    FROM dates d JOIN shipments s ON s.actual_delivery IS NOT NULL AND s.actual_delivery <= d.as_of
    GROUP BY d.as_of, s.warehouse_id
), base AS (
    SELECT d.as_of, i.product_id, i.warehouse_id, i.stock_quantity - i.reserved_quantity AS a,
           COALESCE(v.v, 0.1) AS v, COALESCE(NULLIF(st.t, 0), 5.0) AS t
    FROM dates d CROSS JOIN stock_snapshot i
    LEFT JOIN velocity v ON v.as_of = d.as_of AND v.product_id = i.product_id AND v.warehouse_id = i.warehouse_id
    LEFT JOIN shipment_time st ON st.as_of = d.as_of AND st.warehouse_id = i.warehouse_id
), levels AS (
    SELECT *, v * 14 AS safety, v * (t + 7) AS reorder FROM base
), targets AS (
    SELECT *, safety + v * 30 AS target FROM levels WHERE CAST(a AS DOUBLE) <= reorder
)
SELECT as_of, product_id, warehouse_id,
       CAST(GREATEST(1, FLOOR(target - a)) AS BIGINT) AS recommended_restock_quantity,
       CAST(a AS BIGINT) AS current_available_stock,
       CAST(printf('%.2f', v) AS DOUBLE) AS sales_velocity_per_day,
       CAST(printf('%.1f', t) AS DOUBLE) AS avg_shipment_time_days,
       CAST(printf('%.1f', reorder) AS DOUBLE) AS reorder_point,
       CAST(printf('%.1f', safety) AS DOUBLE) AS safety_stock,
       CAST(printf('%.1f', target) AS DOUBLE) AS target_stock,
       CAST(printf('%.1f', (reorder - a) / NULLIF(reorder, 0) * 100) AS DOUBLE) AS urgency_score
FROM targets
