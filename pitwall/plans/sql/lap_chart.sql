-- Car numbers in position order after every lap.
SELECT series, season, round_number, session_type, LapNumber,
  list(DriverNumber ORDER BY Position, DriverNumber) AS running_order, count(*) AS cars
FROM ({{_race_laps}})
WHERE Position IS NOT NULL AND DriverNumber IS NOT NULL
GROUP BY ALL
