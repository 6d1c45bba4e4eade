-- A stop, the car ahead on the lap before, that car's next stop, and the gaps before and after both.
WITH stops AS ({{pit_stops}}), gaps AS ({{gaps_by_lap}}),
met AS (
  SELECT s.series, s.season, s.round_number, s.session_type, s.DriverNumber, s.in_lap, b.DriverNumber AS rival,
    a.gap_ns - b.gap_ns AS gap_before_ns,
    (SELECT min(t.in_lap) FROM stops t
     WHERE t.series = s.series AND t.season = s.season AND t.round_number = s.round_number
       AND t.session_type = s.session_type AND t.DriverNumber = b.DriverNumber AND t.in_lap >= s.in_lap) AS rival_in_lap
  FROM stops s
  JOIN gaps a ON a.series = s.series AND a.season = s.season AND a.round_number = s.round_number
    AND a.session_type = s.session_type AND a.DriverNumber = s.DriverNumber AND a.LapNumber = s.in_lap - 1
  JOIN gaps b ON b.series = s.series AND b.season = s.season AND b.round_number = s.round_number
    AND b.session_type = s.session_type AND b.LapNumber = a.LapNumber AND b.order_on_lap = a.order_on_lap - 1
)
SELECT m.series, m.season, m.round_number, m.session_type, m.DriverNumber, m.in_lap, m.rival, m.rival_in_lap,
  m.gap_before_ns, a.gap_ns - b.gap_ns AS gap_after_ns, m.gap_before_ns - (a.gap_ns - b.gap_ns) AS gained_ns,
  a.gap_ns < b.gap_ns AS undercut
FROM met m
JOIN gaps a ON a.series = m.series AND a.season = m.season AND a.round_number = m.round_number
  AND a.session_type = m.session_type AND a.DriverNumber = m.DriverNumber AND a.LapNumber = m.rival_in_lap + 1
JOIN gaps b ON b.series = m.series AND b.season = m.season AND b.round_number = m.round_number
  AND b.session_type = m.session_type AND b.DriverNumber = m.rival AND b.LapNumber = m.rival_in_lap + 1
WHERE m.rival_in_lap > m.in_lap AND NOT EXISTS (
  SELECT 1 FROM stops o
  WHERE o.series = m.series AND o.season = m.season AND o.round_number = m.round_number
    AND o.session_type = m.session_type AND o.DriverNumber = m.DriverNumber
    AND o.in_lap > m.in_lap AND o.in_lap <= m.rival_in_lap
)
