-- Each car's laps, last lap, best lap and latest position per session.
WITH s AS (
  SELECT * REPLACE (CASE WHEN session_type IN ('R', 'S') THEN session_type ELSE 'R' END AS session_type)
  FROM ({{clean_laps_lenient}})
)
SELECT series, season, round_number, session_type, DriverNumber, max(LapNumber) AS laps,
  arg_max_null(LapTime, ("Time" IS NOT NULL, "Time", -row_order)) AS last_lap_ns,
  CAST(trunc(arg_max_null(Position, ("Time" IS NOT NULL, "Time", -row_order))) AS BIGINT) AS position,
  min(LapTime) AS best_lap_ns
FROM s GROUP BY ALL
