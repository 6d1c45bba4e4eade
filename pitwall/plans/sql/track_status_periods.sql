-- A period starts where no other lap of its state reaches over, and ends at the first such end.
WITH laps AS (
  SELECT rl.series, rl.season, rl.round_number, rl.session_type, rl.LapNumber, rl.DriverNumber, f.LapStartTime AS s, f."Time" AS e,
    unnest(list_filter([
      CASE WHEN contains(f.TrackStatus, '4') THEN 'sc' END,
      CASE WHEN contains(f.TrackStatus, '6') OR contains(f.TrackStatus, '7') THEN 'vsc' END,
      CASE WHEN contains(f.TrackStatus, '5') THEN 'red' END,
      CASE WHEN contains(f.TrackStatus, '2') THEN 'yellow' END], lambda x: x IS NOT NULL)) AS status
  FROM ({{_race_laps}}) rl JOIN lap_feed f ON f.row_order = rl.row_order
  WHERE f."Time" >= f.LapStartTime
),
starts AS (
  SELECT DISTINCT series, season, round_number, session_type, status, s FROM laps a
  WHERE NOT EXISTS (
    SELECT 1 FROM laps o WHERE o.series = a.series AND o.season = a.season AND o.round_number = a.round_number
      AND o.session_type = a.session_type AND o.status = a.status AND o.s < a.s AND o.e >= a.s)
),
periods AS (
  SELECT *, row_number() OVER w AS period_no, lead(s) OVER w AS next_s FROM starts
  WINDOW w AS (PARTITION BY series, season, round_number, session_type, status ORDER BY s)
)
SELECT p.series, p.season, p.round_number, p.session_type, p.status, p.period_no, min(l.s) AS start_ns, max(l.e) AS end_ns,
  min(l.LapNumber) AS first_lap, max(l.LapNumber) AS last_lap, count(DISTINCT l.DriverNumber) AS cars
FROM periods p JOIN laps l ON l.series = p.series AND l.season = p.season AND l.round_number = p.round_number
  AND l.session_type = p.session_type AND l.status = p.status AND l.s >= p.s AND (p.next_s IS NULL OR l.s < p.next_s)
GROUP BY ALL
