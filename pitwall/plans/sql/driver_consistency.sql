-- Spread of clean green-flag laps around each session's own mean.
WITH z AS (
  SELECT *, LapTime - avg(LapTime) OVER (PARTITION BY series, season, round_number, session_type, DriverNumber) AS z
  FROM ({{_green}})
)
SELECT series, season, DriverNumber, count(*) AS laps,
  count(DISTINCT (round_number, session_type)) AS sessions, stddev_samp(z) / 1e6 AS stddev_ms
FROM z GROUP BY ALL HAVING count(*) >= 2
