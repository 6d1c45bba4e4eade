-- Distinct driver, number and team per series, season and session type.
WITH s AS (
  SELECT * REPLACE (CASE WHEN session_type IN ('R', 'S') THEN session_type ELSE 'R' END AS session_type)
  FROM ({{clean_laps_lenient}})
)
SELECT series, season, session_type, Driver, DriverNumber, Team,
  count(DISTINCT round_number) AS sessions
FROM s GROUP BY ALL
