-- Fastest time in each sector of each session and the lap that set it.
WITH rl AS ({{_race_laps}}),
u AS (
  SELECT series, season, round_number, session_type, DriverNumber, LapNumber, 1 AS sector, Sector1Time AS t FROM rl
  UNION ALL
  SELECT series, season, round_number, session_type, DriverNumber, LapNumber, 2, Sector2Time FROM rl
  UNION ALL
  SELECT series, season, round_number, session_type, DriverNumber, LapNumber, 3, Sector3Time FROM rl
)
SELECT series, season, round_number, session_type, CAST(sector AS BIGINT) AS sector, min(t) AS best_ns,
  arg_min(DriverNumber, (t, DriverNumber, LapNumber)) AS DriverNumber,
  arg_min(LapNumber, (t, DriverNumber, LapNumber)) AS LapNumber
FROM u WHERE t IS NOT NULL GROUP BY ALL
