-- Completed sessions with landed laps (nothing stored yet), newest first.
WITH c AS ({{_completed}}),
s AS (SELECT c.*, t.session_type FROM c CROSS JOIN (VALUES ('R'), ('S')) t(session_type)),
l AS (
  SELECT series, season, round_number,
    upper(regexp_replace(session_type, '^{{ws}}+|{{ws}}+$', '', 'g')) AS session_type, count(*) AS landed_rows
  FROM lap_feed GROUP BY ALL
)
SELECT s.series, s.season, s.round_number, s.session_type, s.event_name, l.landed_rows,
  row_number() OVER (PARTITION BY s.series, s.season, s.session_type ORDER BY s.round_number DESC) AS pending_rank
FROM s JOIN l ON l.series = s.series AND l.season = s.season AND l.round_number = s.round_number
             AND l.session_type = s.session_type
