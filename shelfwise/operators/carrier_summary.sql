-- One row per carrier from its service levels' rounded performance figures.
WITH perf AS (
    SELECT carrier_id, service_level, COUNT(*) AS n,
           round_even(AVG(CAST(actual_delivery - ship_date AS DOUBLE)) * 100, 0) / 100 AS avg_days,
           MIN(actual_delivery - ship_date) AS min_days, MAX(actual_delivery - ship_date) AS max_days,
           round_even(CAST(COUNT_IF(actual_delivery <= estimated_delivery) AS DOUBLE) * 100.0 / COUNT(*) * 100, 0) / 100 AS pct
    FROM shipments WHERE actual_delivery IS NOT NULL
    GROUP BY carrier_id, service_level
)
SELECT carrier_id,
       CAST(SUM(CAST(avg_days AS DECIMAL(20,2))) AS DOUBLE) / COUNT(*) AS avg_delivery_days,
       CAST(MIN(min_days) AS BIGINT) AS min_delivery_days,
       CAST(MAX(max_days) AS BIGINT) AS max_delivery_days,
       CAST(SUM(CAST(pct AS DECIMAL(20,2))) AS DOUBLE) / COUNT(*) AS on_time_percentage,
       CAST(SUM(n) AS BIGINT) AS total_shipments
FROM perf GROUP BY carrier_id
