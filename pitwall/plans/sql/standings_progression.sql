-- Running points and rank after every round of each season.
WITH rep AS (SELECT * FROM ({{round_report}}) WHERE DriverNumber IS NOT NULL),
pr AS (SELECT series, season, round_number, DriverNumber, sum(Points) AS pts FROM rep GROUP BY ALL),
rounds AS (SELECT DISTINCT series, season, round_number FROM rep),
nums AS (SELECT DISTINCT series, season, DriverNumber FROM rep),
g AS (
  SELECT r.series, r.season, r.round_number, n.DriverNumber, coalesce(pr.pts, 0) AS pts
  FROM rounds r JOIN nums n ON n.series = r.series AND n.season = r.season
  LEFT JOIN pr ON pr.series = r.series AND pr.season = r.season AND pr.round_number = r.round_number
              AND pr.DriverNumber = n.DriverNumber
),
c AS (
  SELECT series, season, round_number, DriverNumber,
    CAST(sum(pts) OVER (PARTITION BY series, season, DriverNumber ORDER BY round_number
                        ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_points
  FROM g
)
SELECT *, row_number() OVER (PARTITION BY series, season, round_number
                             ORDER BY cum_points DESC, DriverNumber) AS rank_after
FROM c
