-- Pit entry on lap k followed by a pit exit on lap k+1.
WITH n AS (
  SELECT *, lead(LapNumber) OVER w AS n_lap, lead(PitOutTime) OVER w AS n_out,
         lead(Compound) OVER w AS n_compound
  FROM ({{_race_laps}}) WHERE DriverNumber IS NOT NULL
  WINDOW w AS (PARTITION BY series, season, round_number, session_type, DriverNumber ORDER BY LapNumber)
)
SELECT series, season, round_number, session_type, DriverNumber,
  row_number() OVER (PARTITION BY series, season, round_number, session_type, DriverNumber
                     ORDER BY LapNumber) AS stop_number,
  LapNumber AS in_lap, n_out - PitInTime AS pit_lane_ns,
  Compound AS compound_before, n_compound AS compound_after
FROM n WHERE PitInTime IS NOT NULL AND n_lap = LapNumber + 1 AND n_out IS NOT NULL
