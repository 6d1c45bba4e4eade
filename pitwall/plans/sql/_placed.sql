-- Samples on the lap whose span holds them (smallest lap number if several).
SELECT s.*, sp.LapNumber, sp.LapStartTime
FROM ({{_samples}}) s
JOIN ({{_spans}}) sp
  ON sp.series = s.series AND sp.season = s.season AND sp.round_number = s.round_number
 AND sp.session_type = s.session_type AND sp.DriverNumber = s.DriverNumber
 AND s.SessionTime BETWEEN sp.LapStartTime AND sp."Time"
QUALIFY row_number() OVER (PARTITION BY s.series, s.season, s.round_number, s.session_type, s.DriverNumber,
                                        s.SessionTime ORDER BY sp.LapNumber NULLS LAST) = 1
