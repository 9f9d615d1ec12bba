-- Shipments whose dates contradict each other or their order's date, one row per broken rule.
SELECT s.shipment_id, 'shipped_before_ordered' AS rule
FROM shipments s JOIN order_book o ON o.order_id = s.order_id WHERE s.ship_date < o.order_date
UNION ALL
SELECT shipment_id, 'estimated_before_shipped' FROM shipments WHERE estimated_delivery < ship_date
UNION ALL
SELECT shipment_id, 'delivered_before_shipped' FROM shipments WHERE actual_delivery < ship_date
