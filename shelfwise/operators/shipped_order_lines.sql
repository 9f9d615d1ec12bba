-- Each order paired with each of its shipments.
SELECT s.shipment_id, o.order_id, o.customer_id, o.product_id, o.order_date, o.order_status, o.quantity,
       s.warehouse_id, s.carrier_id, s.service_level, s.ship_date
FROM order_book o JOIN shipments s ON s.order_id = o.order_id
