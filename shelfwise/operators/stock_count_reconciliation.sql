-- Each stock count explained by the count before it and the units shipped since, in DuckDB SQL.
WITH standing AS (
    SELECT * FROM stock_history
    QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id, warehouse_id, counted_at ORDER BY count_id DESC) = 1
), pairs AS (
    SELECT *, LAG(stock_quantity) OVER before AS previous_quantity, LAG(counted_at) OVER before AS previous_at
    FROM standing WINDOW before AS (PARTITION BY product_id, warehouse_id ORDER BY counted_at)
), shipped AS (
    SELECT o.product_id, s.warehouse_id, s.ship_date, o.quantity FROM shipments s JOIN order_book o ON o.order_id = s.order_id
), moved AS (
    SELECT p.count_id, CAST(COALESCE(SUM(s.quantity), 0) AS BIGINT) AS shipped_units
    FROM pairs p
    LEFT JOIN shipped s ON s.product_id = p.product_id AND s.warehouse_id = p.warehouse_id
        AND s.ship_date > CAST(p.previous_at AS DATE) AND s.ship_date <= CAST(p.counted_at AS DATE)
    WHERE p.previous_at IS NOT NULL
    GROUP BY p.count_id
)
SELECT p.count_id, p.product_id, p.warehouse_id, p.counted_at, p.previous_quantity, p.stock_quantity, m.shipped_units,
       p.stock_quantity - p.previous_quantity + m.shipped_units AS unexplained_units
FROM pairs p JOIN moved m ON m.count_id = p.count_id
