-- After each round, who can still win: points still available against the leader.
WITH p AS ({{standings_progression}}),
cal AS (
  SELECT series, season, RoundNumber AS round_number,
    25 + CASE WHEN bool_or(EventFormat = 'sprint_qualifying') THEN 8 ELSE 0 END AS value
  FROM race_calendar WHERE NOT is_testing AND RoundNumber IS NOT NULL GROUP BY ALL
),
lead AS (
  SELECT *, max(cum_points) OVER (PARTITION BY series, season, round_number) AS leader_points FROM p
)
SELECT l.series, l.season, l.round_number, l.DriverNumber, l.cum_points, l.leader_points,
  CAST(coalesce((SELECT sum(c.value) FROM cal c WHERE c.series = l.series AND c.season = l.season
                  AND c.round_number > l.round_number), 0) AS BIGINT) AS max_left,
  l.cum_points + coalesce((SELECT sum(c.value) FROM cal c WHERE c.series = l.series AND c.season = l.season
                  AND c.round_number > l.round_number), 0) >= l.leader_points AS alive
FROM lead l
