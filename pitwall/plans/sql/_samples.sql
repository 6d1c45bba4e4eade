-- One row per car sample, NaN speed as null.
SELECT series, season, round_number, session_type, DriverNumber, SessionTime, Date,
  CASE WHEN NOT isnan(Speed) THEN Speed END AS Speed, RPM, nGear, Throttle, Brake, DRS, Source
FROM (
  SELECT DISTINCT ON (series, season, round_number, session_type, DriverNumber, SessionTime) *
  FROM car_telemetry
)
