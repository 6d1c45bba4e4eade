-- Clean green-flag laps of the race laps.
SELECT * FROM ({{_race_laps}})
WHERE LapTime IS NOT NULL AND is_green_flag AND PitInTime IS NULL AND PitOutTime IS NULL
  AND LapNumber > 1 AND DriverNumber IS NOT NULL
