-- Races whose best lap is below that of every earlier race at the circuit.
WITH c AS (
  SELECT series, season, RoundNumber AS round_number, min(Location) AS Location
  FROM race_calendar WHERE NOT is_testing AND RoundNumber IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT c.Location, l.* FROM ({{_race_laps}}) l JOIN lap_feed f ON f.row_order = l.row_order
  JOIN c ON c.series = l.series AND c.season = l.season AND c.round_number = l.round_number
  WHERE l.session_type = 'R' AND l.LapTime IS NOT NULL AND f.Deleted IS DISTINCT FROM true
  QUALIFY row_number() OVER (PARTITION BY l.series, l.season, l.round_number ORDER BY l.LapTime, l.DriverNumber, l.LapNumber) = 1
),
e AS (
  SELECT r.*, (SELECT min(o.LapTime) FROM r o WHERE o.series = r.series AND o.Location = r.Location
    AND (o.season < r.season OR o.season = r.season AND o.round_number < r.round_number)) AS standing
  FROM r
)
SELECT series, Location, season, round_number, Driver, DriverNumber, Team, LapNumber, LapTime AS record_ns, standing - LapTime AS improvement_ns
FROM e WHERE standing IS NULL OR LapTime < standing
