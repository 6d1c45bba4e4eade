-- The first lap after which a car is silent for 300 seconds while others go on.
WITH r AS (
  SELECT series, season, round_number, session_type, DriverNumber, "Time" AS t, max(LapNumber) AS lap
  FROM ({{_race_laps}}) GROUP BY ALL
),
silent AS (
  SELECT *, EXISTS (
      SELECT 1 FROM r n WHERE n.series = r.series AND n.season = r.season AND n.round_number = r.round_number
        AND n.session_type = r.session_type AND n.DriverNumber = r.DriverNumber AND n.t > r.t) AS resumed
  FROM r
  WHERE NOT EXISTS (
      SELECT 1 FROM r n WHERE n.series = r.series AND n.season = r.season AND n.round_number = r.round_number
        AND n.session_type = r.session_type AND n.DriverNumber = r.DriverNumber AND n.t > r.t AND n.t <= r.t + 300000000000)
    AND EXISTS (
      SELECT 1 FROM r n WHERE n.series = r.series AND n.season = r.season AND n.round_number = r.round_number
        AND n.session_type = r.session_type AND n.t > r.t + 300000000000)
    AND EXISTS (
      SELECT 1 FROM r n WHERE n.series = r.series AND n.season = r.season AND n.round_number = r.round_number
        AND n.session_type = r.session_type AND n.DriverNumber <> r.DriverNumber AND n.lap > r.lap AND n.t <= r.t + 300000000000)
)
SELECT series, season, round_number, session_type, DriverNumber, lap AS last_lap, t AS silent_from_ns, resumed FROM silent
QUALIFY row_number() OVER (PARTITION BY series, season, round_number, session_type, DriverNumber ORDER BY t) = 1
