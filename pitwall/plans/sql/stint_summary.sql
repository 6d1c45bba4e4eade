-- One line per tyre stint.
WITH rl AS (
  SELECT *, (LapTime IS NOT NULL AND is_green_flag AND PitInTime IS NULL AND PitOutTime IS NULL
             AND LapNumber > 1) AS green
  FROM ({{_race_laps}})
)
SELECT series, season, round_number, session_type, DriverNumber, Stint,
  arg_min(Compound, LapNumber) FILTER (WHERE Compound IS NOT NULL) AS compound,
  count(*) AS laps, min(LapNumber) AS first_lap, max(LapNumber) AS last_lap,
  arg_min_null(TyreLife, LapNumber) AS start_tyre_life,
  count(*) FILTER (WHERE green) AS green_laps,
  avg(LapTime) FILTER (WHERE green) / 1e6 AS mean_green_ms
FROM rl WHERE DriverNumber IS NOT NULL AND Stint IS NOT NULL
GROUP BY ALL
