-- Safety stock at 2026-06-30 from the spread of 90 days of demand and of shipment times, in DuckDB SQL.
WITH days AS (
    SELECT CAST(DATE '2026-06-30' - INTERVAL (i) DAY AS DATE) AS day FROM range(90) t(i)
), sold AS (
    SELECT o.product_id, s.warehouse_id, o.order_date, SUM(o.quantity) AS units
    FROM order_book o JOIN shipments s ON s.order_id = o.order_id
    WHERE o.order_status IN ('Shipped', 'Delivered')
    GROUP BY ALL
), demand AS (
    SELECT i.product_id, i.warehouse_id, AVG(COALESCE(s.units, 0)) AS m, VAR_POP(COALESCE(s.units, 0)) AS s2
    FROM (SELECT DISTINCT product_id, warehouse_id FROM stock_snapshot) i CROSS JOIN days d
    LEFT JOIN sold s ON s.product_id = i.product_id AND s.warehouse_id = i.warehouse_id AND s.order_date = d.day
    GROUP BY i.product_id, i.warehouse_id
), times AS (
    SELECT warehouse_id, AVG(actual_delivery - ship_date) AS t, VAR_POP(actual_delivery - ship_date) AS u2
    FROM shipments WHERE actual_delivery IS NOT NULL GROUP BY warehouse_id
), rated AS (
    SELECT i.product_id, i.warehouse_id, d.m, d.s2, COALESCE(NULLIF(t.t, 0), 5.0) AS t, COALESCE(t.u2, 0) AS u2
    FROM stock_snapshot i
    JOIN demand d ON d.product_id = i.product_id AND d.warehouse_id = i.warehouse_id
    LEFT JOIN times t ON t.warehouse_id = i.warehouse_id
)
SELECT product_id, warehouse_id, m AS avg_daily_units, t AS avg_shipment_days,
       1.645 * SQRT(GREATEST(t, 0) * s2 + m * m * u2) AS safety_stock
FROM rated
