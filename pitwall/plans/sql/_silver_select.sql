SELECT row_order, series, season, round_number,
  upper(regexp_replace(event_name, '^{{ws}}+|{{ws}}+$', '', 'g')) AS event_name,
  _st AS session_type, "Time",
  upper(regexp_replace(Driver, '^{{ws}}+|{{ws}}+$', '', 'g')) AS Driver,
  dn AS DriverNumber, LapTime, ln AS LapNumber, sn AS Stint, PitOutTime, PitInTime,
  Sector1Time, Sector2Time, Sector3Time,
  CASE WHEN NOT isnan(SpeedI1) THEN SpeedI1 END AS SpeedI1,
  CASE WHEN NOT isnan(SpeedI2) THEN SpeedI2 END AS SpeedI2,
  CASE WHEN NOT isnan(SpeedFL) THEN SpeedFL END AS SpeedFL,
  CASE WHEN NOT isnan(SpeedST) THEN SpeedST END AS SpeedST,
  IsPersonalBest,
  upper(regexp_replace(Compound, '^{{ws}}+|{{ws}}+$', '', 'g')) AS Compound,
  tl AS TyreLife, FreshTyre,
  regexp_replace(Team, '^{{ws}}+|{{ws}}+$', '', 'g') AS Team,
  ts AS TrackStatus,
  CASE WHEN NOT isnan(Position) THEN Position END AS Position,
  source,
  LapTime IS NOT NULL AS is_LapTime_not_na,
  PitOutTime IS NOT NULL AS is_pit_out_time_not_na,
  PitInTime IS NOT NULL AS is_pit_in_time_not_na,
  Sector1Time IS NOT NULL AS is_s1_notna,
  Sector2Time IS NOT NULL AS is_s2_notna,
  Sector3Time IS NOT NULL AS is_s3_notna,
  (Sector1Time IS NOT NULL AND Sector2Time IS NOT NULL AND Sector3Time IS NOT NULL) AS is_sector_complete,
  (coalesce(NOT isnan(SpeedI1), false) AND coalesce(NOT isnan(SpeedI2), false)
   AND coalesce(NOT isnan(SpeedFL), false) AND coalesce(NOT isnan(SpeedST), false)) AS is_speed_complete,
  coalesce(ts = 1, false) AS is_green_flag,
  coalesce(NOT isnan(Position), false) AS is_position_not_na
