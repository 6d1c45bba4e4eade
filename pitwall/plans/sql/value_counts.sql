-- Rows per value of the categorical columns of lenient silver.
WITH s AS ({{clean_laps_lenient}}),
u AS (
  SELECT 'Driver' AS column_name, Driver AS value FROM s
  UNION ALL SELECT 'Compound', Compound FROM s
  UNION ALL SELECT 'FreshTyre', CAST(FreshTyre AS VARCHAR) FROM s
  UNION ALL SELECT 'Team', Team FROM s
  UNION ALL SELECT 'season', CAST(season AS VARCHAR) FROM s
  UNION ALL SELECT 'round_number', CAST(round_number AS VARCHAR) FROM s
  UNION ALL SELECT 'event_name', event_name FROM s
  UNION ALL SELECT 'session_type', session_type FROM s
)
SELECT column_name, value, count(*) AS rows FROM u WHERE value IS NOT NULL GROUP BY ALL
