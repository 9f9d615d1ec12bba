-- Units, orders, revenue and customers per known product over 90 days of fulfilled orders.
SELECT p.product_id, p.product_name, p.product_category, p.unit_price,
       CAST(SUM(o.quantity) AS BIGINT) AS total_units_sold,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(SUM(o.quantity * p.unit_price) AS DOUBLE) AS total_revenue,
       round_even(AVG(CAST(o.quantity AS DOUBLE)) * 100, 0) / 100 AS avg_order_quantity,
       CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS unique_customers
FROM order_book o JOIN products p ON p.product_id = o.product_id
WHERE o.order_status IN ('Shipped', 'Delivered') AND o.order_date >= DATE '2026-06-30' - INTERVAL 90 DAY
GROUP BY p.product_id, p.product_name, p.product_category, p.unit_price
