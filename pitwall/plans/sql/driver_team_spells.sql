-- Continuous spells of a driver with one team across sessions.
WITH ps AS (
  SELECT series, Driver, DriverNumber, season, round_number, session_type,
    arg_min_null(Team, row_order) AS Team
  FROM ({{_race_laps}}) GROUP BY ALL
),
m AS (
  SELECT *,
    CASE WHEN row_number() OVER w > 1 AND (lag(Team) OVER w IS NOT DISTINCT FROM Team) THEN 0 ELSE 1 END AS ch
  FROM ps
  WINDOW w AS (PARTITION BY series, Driver, DriverNumber ORDER BY season, round_number, session_type)
),
s AS (
  SELECT *, sum(ch) OVER (PARTITION BY series, Driver, DriverNumber
                          ORDER BY season, round_number, session_type ROWS UNBOUNDED PRECEDING) AS spell
  FROM m
)
SELECT series, Driver, DriverNumber, any_value(Team) AS Team,
  arg_min(season, (season, round_number, session_type)) AS from_season,
  arg_min(round_number, (season, round_number, session_type)) AS from_round,
  arg_max(season, (season, round_number, session_type)) AS to_season,
  arg_max(round_number, (season, round_number, session_type)) AS to_round,
  count(*) AS sessions
FROM s GROUP BY series, Driver, DriverNumber, spell
