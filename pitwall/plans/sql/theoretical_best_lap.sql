-- Ideal lap from the best three sectors against the best actual lap.
WITH a AS (
  SELECT series, season, round_number, session_type, DriverNumber,
    min(Sector1Time) AS best_s1, min(Sector2Time) AS best_s2, min(Sector3Time) AS best_s3,
    min(LapTime) AS best_lap_ns
  FROM ({{_race_laps}}) WHERE DriverNumber IS NOT NULL GROUP BY ALL
)
SELECT series, season, round_number, session_type, DriverNumber, best_s1, best_s2, best_s3,
  best_s1 + best_s2 + best_s3 AS ideal_ns, best_lap_ns,
  best_lap_ns - (best_s1 + best_s2 + best_s3) AS gain_ns
FROM a
