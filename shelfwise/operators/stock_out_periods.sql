-- Out-of-stock periods up to 2026-06-30, their length and the sales they cost, in DuckDB SQL.
WITH counts AS (
    SELECT product_id, warehouse_id, counted_at, stock_quantity - reserved_quantity <= 0 AS is_out,
           ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id ORDER BY counted_at) AS place
    FROM stock_history
    WHERE counted_at < TIMESTAMP '2026-07-01'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id, counted_at ORDER BY count_id DESC) = 1
), ordered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id ORDER BY counted_at)
            - ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id, is_out ORDER BY counted_at) AS island
    FROM counts
), runs AS (
    SELECT product_id, warehouse_id, MIN(counted_at) AS started_at, MAX(counted_at) AS last_out
    FROM ordered WHERE is_out GROUP BY product_id, warehouse_id, island
), periods AS (
    SELECT r.product_id, r.warehouse_id, r.started_at, MIN(c.counted_at) AS ended_at
    FROM runs r
    LEFT JOIN counts c ON c.product_id = r.product_id AND c.warehouse_id = r.warehouse_id AND NOT c.is_out AND c.counted_at > r.last_out
    GROUP BY r.product_id, r.warehouse_id, r.started_at
), sold AS (
    SELECT o.product_id, s.warehouse_id, o.order_date, o.quantity
    FROM order_book o JOIN shipments s ON s.order_id = o.order_id
    WHERE o.order_status IN ('Shipped', 'Delivered')
), rated AS (
    SELECT p.product_id, p.warehouse_id, p.started_at, p.ended_at,
           COALESCE(CAST(SUM(s.quantity) AS DOUBLE) / 30.0, 0.1) AS v,
           COALESCE(CAST(p.ended_at AS DATE), DATE '2026-06-30') - CAST(p.started_at AS DATE) AS days
    FROM periods p
    LEFT JOIN sold s ON s.product_id = p.product_id AND s.warehouse_id = p.warehouse_id
        AND s.order_date BETWEEN CAST(p.started_at AS DATE) - INTERVAL 30 DAY AND CAST(p.started_at AS DATE)
    GROUP BY p.product_id, p.warehouse_id, p.started_at, p.ended_at
)
SELECT product_id, warehouse_id, started_at, ended_at, CAST(days AS BIGINT) AS days, days * v AS lost_units FROM rated
