-- Points scored in each round, as a map, per driver and season.
WITH pr AS (
  SELECT series, season, DriverNumber, round_number, CAST(sum(Points) AS BIGINT) AS pts
  FROM ({{round_report}}) WHERE DriverNumber IS NOT NULL GROUP BY ALL
)
SELECT series, season, DriverNumber,
  map(list(round_number ORDER BY round_number), list(pts ORDER BY round_number)) AS points_by_round,
  CAST(sum(pts) AS BIGINT) AS total
FROM pr GROUP BY ALL
