-- Points per team and session type, per team and per season.
WITH rep AS (SELECT * FROM ({{round_report}}) WHERE Team IS NOT NULL)
SELECT series, season, Team, session_type, 'type' AS level, CAST(sum(Points) AS BIGINT) AS points,
  count(*) AS rows_counted FROM rep GROUP BY series, season, Team, session_type
UNION ALL
SELECT series, season, Team, NULL, 'team', CAST(sum(Points) AS BIGINT), count(*) FROM rep GROUP BY series, season, Team
UNION ALL
SELECT series, season, NULL, NULL, 'season', CAST(sum(Points) AS BIGINT), count(*) FROM rep GROUP BY series, season
