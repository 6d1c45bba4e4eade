-- Speed against distance along each car's fastest lap.
WITH fast AS (
  SELECT series, season, round_number, session_type, DriverNumber,
    arg_min(LapNumber, (LapTime, LapNumber)) AS LapNumber,
    arg_min(LapStartTime, (LapTime, LapNumber)) AS LapStartTime,
    arg_min("Time", (LapTime, LapNumber)) AS LapEnd
  FROM ({{_spans}}) WHERE LapTime IS NOT NULL AND DriverNumber IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT s.series, s.season, s.round_number, s.session_type, s.DriverNumber, f.LapNumber, s.SessionTime,
    s.Speed, f.LapStartTime
  FROM ({{_samples}}) s JOIN fast f USING (series, season, round_number, session_type, DriverNumber)
  WHERE s.Speed IS NOT NULL AND s.SessionTime BETWEEN f.LapStartTime AND f.LapEnd
),
st AS (
  SELECT *, Speed / 3.6 * (SessionTime - coalesce(lag(SessionTime) OVER w, LapStartTime)) / 1e9 AS step
  FROM s
  WINDOW w AS (PARTITION BY series, season, round_number, session_type, DriverNumber ORDER BY SessionTime)
)
SELECT series, season, round_number, session_type, DriverNumber, LapNumber, SessionTime, Speed,
  sum(step) OVER (PARTITION BY series, season, round_number, session_type, DriverNumber ORDER BY SessionTime
                  ROWS UNBOUNDED PRECEDING) AS Distance
FROM st
