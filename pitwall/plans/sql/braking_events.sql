-- Brake applications per lap with samples.
WITH m AS (
  SELECT *, lag(Brake) OVER (PARTITION BY series, season, round_number, session_type, DriverNumber, LapNumber
                             ORDER BY SessionTime) AS prev
  FROM ({{_placed}})
)
SELECT series, season, round_number, session_type, DriverNumber, LapNumber,
  count(*) FILTER (WHERE Brake AND NOT coalesce(prev, false)) AS brake_events, count(*) AS samples
FROM m GROUP BY ALL
