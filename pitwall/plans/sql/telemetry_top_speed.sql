-- Highest speed per car and session, where first reached, ranked in the session.
WITH a AS (
  SELECT series, season, round_number, session_type, DriverNumber, max(Speed) AS top_speed,
    arg_min(SessionTime, (-Speed, SessionTime)) AS at_ns
  FROM ({{_samples}}) WHERE Speed IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY series, season, round_number, session_type
                             ORDER BY top_speed DESC, DriverNumber) AS speed_rank
FROM a
