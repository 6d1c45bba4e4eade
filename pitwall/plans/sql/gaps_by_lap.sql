-- Gap to the leader and interval to the car ahead at the end of every lap.
SELECT series, season, round_number, session_type, LapNumber, DriverNumber,
  row_number() OVER w AS order_on_lap,
  "Time" - min("Time") OVER (PARTITION BY series, season, round_number, session_type, LapNumber) AS gap_ns,
  "Time" - lag("Time") OVER w AS interval_ns
FROM ({{_race_laps}})
WHERE Position IS NOT NULL
WINDOW w AS (PARTITION BY series, season, round_number, session_type, LapNumber ORDER BY "Time", DriverNumber)
