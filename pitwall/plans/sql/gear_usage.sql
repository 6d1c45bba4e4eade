-- Share of each car's samples in each gear per session.
WITH a AS (
  SELECT series, season, round_number, session_type, DriverNumber, nGear, count(*) AS samples
  FROM ({{_samples}}) GROUP BY ALL
)
SELECT *, samples / sum(samples) OVER (PARTITION BY series, season, round_number, session_type, DriverNumber) AS share
FROM a
