-- Time with the flap open and openings per car and session.
WITH m AS (
  SELECT series, season, round_number, session_type, DriverNumber, DRS IN (10, 12, 14) AS op,
    lead(SessionTime) OVER w - SessionTime AS dt,
    lag(DRS IN (10, 12, 14)) OVER w AS prev_op
  FROM ({{_samples}})
  WINDOW w AS (PARTITION BY series, season, round_number, session_type, DriverNumber ORDER BY SessionTime)
)
SELECT series, season, round_number, session_type, DriverNumber,
  CAST(coalesce(sum(dt) FILTER (WHERE op AND dt <= 1000000000), 0) AS BIGINT) AS open_ns,
  count(*) FILTER (WHERE op AND NOT coalesce(prev_op, false)) AS activations
FROM m GROUP BY ALL
