-- Carriers with the highest and lowest mean on-time percentage, ties to the smallest id.
WITH perf AS (
    SELECT carrier_id, service_level,
           round_even(CAST(COUNT_IF(actual_delivery <= estimated_delivery) AS DOUBLE) * 100.0 / COUNT(*) * 100, 0) / 100 AS pct
    FROM shipments WHERE actual_delivery IS NOT NULL
    GROUP BY carrier_id, service_level
), summary AS (
    SELECT carrier_id, CAST(SUM(CAST(pct AS DECIMAL(20,2))) AS DOUBLE) / COUNT(*) AS pct
    FROM perf GROUP BY carrier_id
)
SELECT (SELECT carrier_id FROM summary ORDER BY pct DESC, carrier_id LIMIT 1) AS best_carrier,
       (SELECT MAX(pct) FROM summary) AS best_on_time_percentage,
       (SELECT carrier_id FROM summary ORDER BY pct ASC, carrier_id LIMIT 1) AS worst_carrier,
       (SELECT MIN(pct) FROM summary) AS worst_on_time_percentage
