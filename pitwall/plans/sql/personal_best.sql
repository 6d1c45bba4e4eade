-- Least lap time per session and car, and the first lap with it.
WITH s AS (
  SELECT * REPLACE (CASE WHEN session_type IN ('R', 'S') THEN session_type ELSE 'R' END AS session_type)
  FROM ({{clean_laps_lenient}})
)
SELECT series, season, round_number, session_type, DriverNumber,
  min(LapTime) AS PersonalBest,
  arg_min(LapNumber, (LapTime, LapNumber)) FILTER (WHERE LapTime IS NOT NULL) AS best_lap
FROM s WHERE DriverNumber IS NOT NULL GROUP BY ALL
