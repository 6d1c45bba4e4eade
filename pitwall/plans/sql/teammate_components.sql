-- Connected groups of drivers through shared (season, team) entries, by recursion.
WITH RECURSIVE m AS (
  SELECT DISTINCT series, Driver, season, Team FROM ({{_race_laps}}) WHERE Driver IS NOT NULL
),
nodes AS (SELECT DISTINCT series, Driver FROM m),
edges AS (
  SELECT DISTINCT a.series, a.Driver AS src, b.Driver AS dst
  FROM m a JOIN m b ON a.series = b.series AND a.season = b.season AND a.Team = b.Team
),
reach(series, src, dst) AS (
  SELECT series, Driver, Driver FROM nodes
  UNION
  SELECT r.series, r.src, e.dst FROM reach r JOIN edges e ON e.series = r.series AND e.src = r.dst
),
comp AS (SELECT series, src AS Driver, min(dst) AS component FROM reach GROUP BY ALL)
SELECT series, Driver, component, count(*) OVER (PARTITION BY series, component) AS size FROM comp
