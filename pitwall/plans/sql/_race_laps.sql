-- Lenient silver, unknown session types as races, first row per session, car and lap.
SELECT * FROM (
  SELECT * REPLACE (CASE WHEN session_type IN ('R', 'S') THEN session_type ELSE 'R' END AS session_type)
  FROM ({{clean_laps_lenient}})
)
QUALIFY row_number() OVER (PARTITION BY series, season, round_number, session_type, DriverNumber, LapNumber
                           ORDER BY row_order) = 1
