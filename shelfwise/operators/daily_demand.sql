-- Order-shipment pairs and units per day, product and shipping warehouse, over all fulfilled orders.
SELECT o.order_date, o.product_id, s.warehouse_id, COUNT(*) AS pairs, CAST(SUM(o.quantity) AS BIGINT) AS quantity
FROM order_book o
JOIN shipments s ON s.order_id = o.order_id
WHERE o.order_status IN ('Shipped', 'Delivered')
GROUP BY o.order_date, o.product_id, s.warehouse_id
