-- The category most frequent among the five best sellers, ties to the first in code-point order.
WITH sales AS (
    SELECT p.product_id, p.product_category, SUM(o.quantity) AS units
    FROM order_book o JOIN products p ON p.product_id = o.product_id
    WHERE o.order_status IN ('Shipped', 'Delivered') AND o.order_date >= DATE '2026-06-30' - INTERVAL 90 DAY
    GROUP BY p.product_id, p.product_category
), top AS (SELECT * FROM sales ORDER BY units DESC, product_id LIMIT 5),
counts AS (SELECT product_category, COUNT(*) AS n FROM top GROUP BY product_category)
SELECT (SELECT product_category FROM counts ORDER BY n DESC, product_category LIMIT 1) AS top_category,
       (SELECT CAST(MAX(n) AS BIGINT) FROM counts) AS products
