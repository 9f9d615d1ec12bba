-- Distinct categories, warehouse names and carriers present in the insight results.
WITH shortages AS (
WITH demand AS (
    SELECT o.product_id, s.warehouse_id, SUM(o.quantity) AS total
    FROM order_book o JOIN shipments s ON s.order_id = o.order_id
    WHERE o.order_status IN ('Shipped', 'Delivered') AND o.order_date >= DATE '2026-06-30' - INTERVAL 30 DAY
    GROUP BY o.product_id, s.warehouse_id
), base AS (
    SELECT i.warehouse_id, w.warehouse_name, w.location, i.product_id, p.product_name, p.product_category,
           i.stock_quantity - i.reserved_quantity AS a,
           COALESCE(CAST(d.total AS DOUBLE) / 30.0, 0.1) AS r,
           CAST(COALESCE(d.total, 0) AS BIGINT) AS demand_last_30days
    FROM stock_snapshot i
    JOIN warehouses w ON w.warehouse_id = i.warehouse_id
    LEFT JOIN demand d ON d.product_id = i.product_id AND d.warehouse_id = i.warehouse_id
    LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT warehouse_id, warehouse_name, location, product_id, product_name, product_category,
       CAST(a AS BIGINT) AS available_stock,
       round_even(r * 1000, 0) / 1000 AS daily_demand_rate,
       demand_last_30days,
       round_even((CASE WHEN a = 0 THEN 0 WHEN r > 0 THEN a / r ELSE 999 END) * 10, 0) / 10 AS days_of_stock,
       CASE WHEN a = 0 THEN 'OUT_OF_STOCK'
            WHEN a / NULLIF(r, 0) < 7 THEN 'CRITICAL'
            WHEN a / NULLIF(r, 0) < 14 THEN 'LOW'
            ELSE 'ADEQUATE' END AS stock_status
FROM base
), sales AS (
    SELECT p.product_id, p.product_category, SUM(o.quantity) AS units
    FROM order_book o JOIN products p ON p.product_id = o.product_id
    WHERE o.order_status IN ('Shipped', 'Delivered') AND o.order_date >= DATE '2026-06-30' - INTERVAL 90 DAY
    GROUP BY p.product_id, p.product_category
), top AS (SELECT * FROM sales ORDER BY units DESC, product_id LIMIT 5)
SELECT DISTINCT 'product_category' AS dimension, product_category AS value FROM top WHERE product_category IS NOT NULL
UNION
SELECT DISTINCT 'warehouse_name', warehouse_name FROM shortages WHERE warehouse_name IS NOT NULL
UNION
SELECT DISTINCT 'carrier_id', carrier_id FROM shipments WHERE actual_delivery IS NOT NULL AND carrier_id IS NOT NULL
