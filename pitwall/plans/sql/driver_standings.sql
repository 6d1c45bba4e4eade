-- Drivers' championship from the session reports.
WITH rep AS ({{round_report}}),
agg AS (
  SELECT series, season, DriverNumber,
    arg_min(Driver, (round_number, session_type, report_rank)) FILTER (WHERE Driver IS NOT NULL) AS Driver,
    arg_min(Team, (round_number, session_type, report_rank)) FILTER (WHERE Team IS NOT NULL) AS Team,
    CAST(sum(Points) AS BIGINT) AS Points
  FROM rep WHERE DriverNumber IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY series, season ORDER BY Points DESC, DriverNumber) AS standing_rank
FROM agg
