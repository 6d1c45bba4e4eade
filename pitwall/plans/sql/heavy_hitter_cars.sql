-- Cars holding at least five percent of their series' telemetry rows.
WITH c AS (SELECT series, DriverNumber, count(*) AS est_rows FROM car_telemetry GROUP BY ALL),
t AS (SELECT *, sum(est_rows) OVER (PARTITION BY series) AS total FROM c)
SELECT series, DriverNumber, est_rows, est_rows / total AS share FROM t WHERE est_rows >= 0.05 * total
