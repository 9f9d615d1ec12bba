-- Orders with each of their shipments, names, and the stock left at the shipping warehouse.
WITH sent AS (
    SELECT order_id, BOOL_AND(COALESCE(shipment_status = 'Delivered', FALSE)) AS delivered FROM shipments GROUP BY order_id
)
SELECT o.order_id, s.shipment_id, o.order_date,
       CASE WHEN sent.delivered THEN 'Delivered' WHEN sent.order_id IS NOT NULL THEN 'Shipped' ELSE o.order_status END AS order_status,
       o.quantity, o.customer_id, c.customer_name, o.product_id, p.product_name, s.warehouse_id, w.warehouse_name, s.carrier_id,
       s.shipment_status, s.ship_date, s.actual_delivery, i.stock_quantity - i.reserved_quantity AS available_stock
FROM order_book o
LEFT JOIN sent ON sent.order_id = o.order_id
LEFT JOIN shipments s ON s.order_id = o.order_id
LEFT JOIN shoppers c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = o.product_id
LEFT JOIN warehouses w ON w.warehouse_id = s.warehouse_id
LEFT JOIN stock_snapshot i ON i.product_id = o.product_id AND i.warehouse_id = s.warehouse_id
