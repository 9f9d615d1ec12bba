-- 27 restock policies over 11 weekly dates: recommendations, units, stock-outs within 14 days and those flagged.
WITH dates AS (
    SELECT CAST(DATE '2026-06-16' - INTERVAL (7 * i) DAY AS DATE) AS d FROM range(11) t(i)
), policies AS (
    SELECT * FROM (VALUES (7), (14), (21)) a(safety), (VALUES (3), (7), (14)) b(threshold), (VALUES (30), (60), (90)) c(lookback)
), velocity AS (
    SELECT d.d, l.lookback, o.product_id, s.warehouse_id, CAST(SUM(o.quantity) AS DOUBLE) / l.lookback AS v
    FROM dates d CROSS JOIN (VALUES (30), (60), (90)) l(lookback)
    JOIN order_book o ON o.order_date <= d.d AND o.order_date >= d.d - l.lookback
    JOIN shipments s ON s.order_id = o.order_id
    WHERE o.order_status IN ('Shipped', 'Delivered')
    GROUP BY d.d, l.lookback, o.product_id, s.warehouse_id
), shipment_time AS (
    SELECT d.d, s.warehouse_id, AVG(CAST(s.actual_delivery - s.ship_date AS DOUBLE)) AS t
    FROM dates d JOIN shipments s ON s.actual_delivery <= d.d
    GROUP BY ALL
), stock AS (
    SELECT d.d, h.product_id, h.warehouse_id, h.stock_quantity - h.reserved_quantity AS a
    FROM dates d JOIN stock_history h ON CAST(h.counted_at AS DATE) <= d.d
    QUALIFY ROW_NUMBER() OVER (PARTITION BY d.d, h.product_id, h.warehouse_id ORDER BY h.counted_at DESC, h.count_id DESC) = 1
), outs AS (
    SELECT DISTINCT d.d, h.product_id, h.warehouse_id
    FROM dates d JOIN stock_history h ON CAST(h.counted_at AS DATE) > d.d AND CAST(h.counted_at AS DATE) <= d.d + 14
    WHERE h.stock_quantity - h.reserved_quantity <= 0
), levels AS (
    SELECT p.*, i.a, o.product_id IS NOT NULL AS runs_out, COALESCE(v.v, 0.1) AS v,
           COALESCE(v.v, 0.1) * (COALESCE(NULLIF(st.t, 0), 5.0) + p.threshold) AS reorder
    FROM stock i CROSS JOIN policies p
    LEFT JOIN velocity v ON v.d = i.d AND v.lookback = p.lookback AND v.product_id = i.product_id AND v.warehouse_id = i.warehouse_id
    LEFT JOIN shipment_time st ON st.d = i.d AND st.warehouse_id = i.warehouse_id
    LEFT JOIN outs o ON o.d = i.d AND o.product_id = i.product_id AND o.warehouse_id = i.warehouse_id
)
SELECT safety AS safety_stock_days, threshold AS threshold_days, lookback AS lookback_days,
       COUNT(*) FILTER (a <= reorder) AS flagged,
       CAST(COALESCE(SUM(GREATEST(1, FLOOR(v * safety + v * 30 - a))) FILTER (a <= reorder), 0) AS BIGINT) AS total_units,
       COUNT(*) FILTER (runs_out) AS stockouts,
       COUNT(*) FILTER (runs_out AND a <= reorder) AS caught
FROM levels GROUP BY ALL
