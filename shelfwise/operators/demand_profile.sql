-- Pairs, units, units per pair and daily rate over 30 days per product and warehouse.
SELECT o.product_id, s.warehouse_id, CAST(COUNT(*) AS BIGINT) AS order_frequency,
       CAST(SUM(o.quantity) AS BIGINT) AS total_demand_30days,
       AVG(CAST(o.quantity AS DOUBLE)) AS avg_demand_per_order,
       CAST(SUM(o.quantity) AS DOUBLE) / 30.0 AS daily_demand_rate
FROM order_book o JOIN shipments s ON s.order_id = o.order_id
WHERE o.order_status IN ('Shipped', 'Delivered') AND o.order_date >= DATE '2026-06-30' - INTERVAL 30 DAY
GROUP BY o.product_id, s.warehouse_id
