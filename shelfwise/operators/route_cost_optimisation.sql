-- The cheapest carrier and route for every shipment at its service level, in DuckDB SQL.
WITH priced AS (
    SELECT s.shipment_id, s.service_level, r.delivery_region, s.carrier_id AS current_carrier, l.carrier_id, l.route, l.transit_days,
           CAST(GREATEST(l.cost_per_unit * o.quantity, l.minimum_charge) AS DECIMAL(38, 2)) AS cost
    FROM shipments s
    LEFT JOIN order_book o ON o.order_id = s.order_id
    LEFT JOIN shopper_regions r ON r.customer_id = o.customer_id
    LEFT JOIN lane_costs l ON l.warehouse_id = s.warehouse_id AND l.delivery_region = r.delivery_region AND l.service_level = s.service_level
), chosen AS (
    SELECT *, MIN(cost) FILTER (WHERE carrier_id = current_carrier) OVER (PARTITION BY shipment_id) AS current_cost,
           ROW_NUMBER() OVER (PARTITION BY shipment_id ORDER BY cost, transit_days, carrier_id, route) AS place
    FROM priced
)
SELECT shipment_id, service_level, delivery_region, current_carrier, current_cost,
       carrier_id AS best_carrier, route AS best_route, CASE WHEN carrier_id IS NOT NULL THEN cost END AS best_cost,
       CASE WHEN carrier_id IS NOT NULL THEN current_cost - cost END AS saving
FROM chosen WHERE place = 1
