-- Each lap against the session's least time in every sector.
WITH l AS (SELECT * FROM ({{_race_laps}})),
b AS (
  SELECT series, season, round_number, session_type, min(Sector1Time) AS b1, min(Sector2Time) AS b2, min(Sector3Time) AS b3
  FROM l GROUP BY ALL
),
d AS (
  SELECT series, season, round_number, session_type, DriverNumber, LapNumber,
    Sector1Time - b1 AS s1_loss_ns, Sector2Time - b2 AS s2_loss_ns, Sector3Time - b3 AS s3_loss_ns
  FROM l JOIN b USING (series, season, round_number, session_type)
)
SELECT *, CASE
  WHEN s1_loss_ns > 0 AND s1_loss_ns >= coalesce(s2_loss_ns, 0) AND s1_loss_ns >= coalesce(s3_loss_ns, 0) THEN 1
  WHEN s2_loss_ns > 0 AND s2_loss_ns >= coalesce(s3_loss_ns, 0) THEN 2
  WHEN s3_loss_ns > 0 THEN 3 END AS worst_sector
FROM d
