-- Sessions per car in which it set the fastest lap.
WITH s AS (
  SELECT DISTINCT series, season, round_number, session_type, DriverNumber
  FROM ({{round_report}}) WHERE IsFastestLap
)
SELECT series, season, DriverNumber,
  count(*) FILTER (WHERE session_type = 'R') AS races,
  count(*) FILTER (WHERE session_type = 'S') AS sprints, count(*) AS total
FROM s GROUP BY ALL
