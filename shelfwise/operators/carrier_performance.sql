-- Delivery performance per carrier and service level over delivered shipments.
SELECT carrier_id, service_level,
       CAST(COUNT(*) AS BIGINT) AS total_shipments,
       round_even(AVG(CAST(actual_delivery - ship_date AS DOUBLE)) * 100, 0) / 100 AS avg_delivery_days,
       CAST(MIN(actual_delivery - ship_date) AS BIGINT) AS min_delivery_days,
       CAST(MAX(actual_delivery - ship_date) AS BIGINT) AS max_delivery_days,
       round_even(AVG(CAST(actual_delivery - estimated_delivery AS DOUBLE)) * 100, 0) / 100 AS avg_delay_days,
       round_even(CAST(COUNT_IF(actual_delivery <= estimated_delivery) AS DOUBLE) * 100.0 / COUNT(*) * 100, 0) / 100
           AS on_time_percentage
FROM shipments
WHERE actual_delivery IS NOT NULL
GROUP BY carrier_id, service_level
