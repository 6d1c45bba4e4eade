-- Pace ranking by median clean green-flag lap, cars with at least five.
WITH a AS (
  SELECT series, season, round_number, session_type, DriverNumber, count(*) AS laps,
    quantile_cont(LapTime, 0.5) / 1e6 AS median_ms
  FROM ({{_green}}) GROUP BY ALL HAVING count(*) >= 5
)
SELECT series, season, round_number, session_type, DriverNumber, laps, median_ms,
  row_number() OVER (PARTITION BY series, season, round_number, session_type
                     ORDER BY median_ms, DriverNumber) AS pace_rank,
  median_ms - min(median_ms) OVER (PARTITION BY series, season, round_number, session_type) AS delta_ms
FROM a
