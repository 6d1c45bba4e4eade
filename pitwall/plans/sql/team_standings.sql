-- Constructors' championship summed from driver standings.
WITH ds AS ({{driver_standings}}),
agg AS (
  SELECT series, season, Team, CAST(sum(Points) AS BIGINT) AS Points
  FROM ds WHERE Team IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY series, season ORDER BY Points DESC, Team) AS standing_rank
FROM agg
