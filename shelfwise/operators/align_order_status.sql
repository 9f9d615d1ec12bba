-- Each order's status aligned with its shipments: all Delivered gives Delivered, any other Shipped.
WITH per_order AS (
    SELECT order_id, COUNT(*) AS n, COUNT_IF(shipment_status IS DISTINCT FROM 'Delivered') AS not_delivered
    FROM shipments GROUP BY order_id
)
SELECT o.order_id, o.order_status,
       CASE WHEN p.n IS NULL THEN o.order_status WHEN p.not_delivered = 0 THEN 'Delivered' ELSE 'Shipped' END AS aligned_status,
       (CASE WHEN p.n IS NULL THEN o.order_status WHEN p.not_delivered = 0 THEN 'Delivered' ELSE 'Shipped' END)
           IS DISTINCT FROM o.order_status AS changed
FROM order_book o LEFT JOIN per_order p ON p.order_id = o.order_id
