-- Revenue, purchase and transport cost and margin of every product sold, in DuckDB SQL.
WITH sold AS (
    SELECT * FROM order_book WHERE order_status IN ('Shipped', 'Delivered')
), sales AS (
    SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units FROM sold GROUP BY product_id
), shipped AS (
    SELECT s.shipment_id, o.product_id,
           MIN(GREATEST(l.minimum_charge, CAST(o.quantity * l.cost_per_unit AS DECIMAL(30, 2)))) AS cost
    FROM sold o
    JOIN shipments s ON s.order_id = o.order_id
    LEFT JOIN shopper_regions r ON r.customer_id = o.customer_id
    LEFT JOIN lane_costs l ON l.carrier_id = s.carrier_id AND l.service_level = s.service_level
        AND l.warehouse_id = s.warehouse_id AND l.delivery_region = r.delivery_region
    GROUP BY s.shipment_id, o.product_id
), transport AS (
    SELECT product_id, COALESCE(SUM(cost), 0) AS cost, COUNT(*) - COUNT(cost) AS unpriced FROM shipped GROUP BY product_id
), offers AS (
    SELECT product_id, MIN(unit_cost) AS unit_cost FROM supplier_offers GROUP BY product_id
), figures AS (
    SELECT p.product_id, s.units, CAST(s.units * p.unit_price AS DECIMAL(30, 2)) AS revenue,
           CAST(s.units * o.unit_cost AS DECIMAL(30, 2)) AS purchase_cost,
           CAST(COALESCE(t.cost, 0) AS DECIMAL(30, 2)) AS shipping_cost, COALESCE(t.unpriced, 0) AS unpriced_shipments
    FROM products p
    JOIN sales s ON s.product_id = p.product_id
    LEFT JOIN offers o ON o.product_id = p.product_id
    LEFT JOIN transport t ON t.product_id = p.product_id
)
SELECT *, CAST(revenue - purchase_cost - shipping_cost AS DECIMAL(30, 2)) AS margin FROM figures
