-- Deleted lap times per driver and season with the turn named most often.
WITH k AS ({{_clean_base|partition=series, season, round_number, _st, Driver, LapNumber|order=row_order}}),
d AS (
  SELECT series, season, dn AS DriverNumber,
    TRY_CAST(regexp_extract(coalesce(DeletedReason, ''), '(?i)TURN (\d+)', 1) AS BIGINT) AS turn
  FROM k WHERE Deleted AND dn IS NOT NULL
),
c AS (SELECT series, season, DriverNumber, count(*) AS deleted_laps FROM d GROUP BY ALL),
t AS (SELECT series, season, DriverNumber, turn, count(*) AS n FROM d WHERE turn IS NOT NULL GROUP BY ALL),
top AS (SELECT series, season, DriverNumber, arg_min(turn, (-n, turn)) AS top_turn FROM t GROUP BY ALL)
SELECT c.series, c.season, c.DriverNumber, c.deleted_laps, top.top_turn
FROM c LEFT JOIN top ON top.series = c.series AND top.season = c.season AND top.DriverNumber = c.DriverNumber
