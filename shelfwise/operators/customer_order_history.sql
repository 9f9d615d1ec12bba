-- Every customer's orders by date, with units and spending of the shipped or delivered ones.
SELECT c.customer_id,
       COALESCE(LIST(o.order_id ORDER BY o.order_date, o.order_id) FILTER (o.order_id IS NOT NULL), []) AS order_ids,
       COUNT(o.order_id) AS total_orders,
       MIN(o.order_date) AS first_order_date,
       MAX(o.order_date) AS last_order_date,
       CAST(COALESCE(SUM(o.quantity) FILTER (o.order_status IN ('Shipped', 'Delivered')), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(o.quantity * CAST(p.unit_price AS DECIMAL(18, 2)))
                     FILTER (o.order_status IN ('Shipped', 'Delivered')), 0) AS DECIMAL(30, 2)) AS spending
FROM shoppers c
LEFT JOIN order_book o ON o.customer_id = c.customer_id
LEFT JOIN products p ON p.product_id = o.product_id
GROUP BY c.customer_id
