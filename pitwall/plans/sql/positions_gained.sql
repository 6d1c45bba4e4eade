-- Places gained from the official grid to the lap-derived finish.
WITH g AS (
  SELECT series, season, round_number, session_type, car AS DriverNumber,
    CAST(CASE WHEN GridPosition = 0 THEN version_size ELSE trunc(GridPosition) END AS BIGINT) AS grid
  FROM ({{_latest_results}}) WHERE car IS NOT NULL
),
f AS (
  SELECT series, season, round_number, session_type, DriverNumber, Team, CAST(Position AS BIGINT) AS finish
  FROM ({{round_report}}) WHERE regexp_full_match(Position, '[0-9]+')
)
SELECT f.series, f.season, f.round_number, f.session_type, f.DriverNumber, f.Team, g.grid, f.finish,
  g.grid - f.finish AS gained
FROM f JOIN g ON g.series = f.series AND g.season = f.season AND g.round_number = f.round_number
             AND g.session_type = f.session_type AND g.DriverNumber = f.DriverNumber
