-- Laps per compound per team and season, with the share of the team's laps.
WITH a AS (
  SELECT series, season, Team, Compound, count(*) AS laps
  FROM ({{_race_laps}}) WHERE Team IS NOT NULL AND Compound IS NOT NULL GROUP BY ALL
)
SELECT series, season, Team, Compound, laps,
  laps / sum(laps) OVER (PARTITION BY series, season, Team) AS share
FROM a
