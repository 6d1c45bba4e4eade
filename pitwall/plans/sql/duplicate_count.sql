-- Repeated landed lap rows under the round key and the session-aware key.
WITH f AS (
  SELECT *, upper(regexp_replace(session_type, '^{{ws}}+|{{ws}}+$', '', 'g')) AS _st FROM lap_feed
)
SELECT 'round_key' AS key_name,
  (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT series, season, round_number, Driver, LapNumber FROM f)) AS duplicates
UNION ALL
SELECT 'session_key',
  (SELECT count(*) FROM f) - (SELECT count(*) FROM (SELECT DISTINCT series, season, round_number, _st, Driver, LapNumber FROM f))
