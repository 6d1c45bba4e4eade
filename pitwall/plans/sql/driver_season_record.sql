-- Counts of a car's own report rows beside its standing.
WITH r AS (SELECT *, TRY_CAST(Position AS BIGINT) AS place FROM ({{round_report}}) WHERE LapNumber <> 0),
n AS (
  SELECT series, season, DriverNumber,
    count(*) FILTER (WHERE session_type = 'R') AS races, count(*) FILTER (WHERE session_type = 'R' AND place = 1) AS wins,
    count(*) FILTER (WHERE session_type = 'R' AND place IN (1, 2, 3)) AS podiums,
    count(*) FILTER (WHERE session_type = 'R' AND Position IN ('DNF', 'DNS')) AS retirements,
    min(place) FILTER (WHERE session_type = 'R') AS best_finish, count(*) FILTER (WHERE session_type = 'S' AND place = 1) AS sprint_wins
  FROM r GROUP BY ALL
)
SELECT s.series, s.season, s.DriverNumber, s.Driver, s.Team, coalesce(races, 0) AS races, coalesce(wins, 0) AS wins,
  coalesce(podiums, 0) AS podiums, coalesce(retirements, 0) AS retirements, best_finish, coalesce(sprint_wins, 0) AS sprint_wins,
  s.Points, s.standing_rank
FROM ({{driver_standings}}) s LEFT JOIN n ON n.series = s.series AND n.season = s.season AND n.DriverNumber = s.DriverNumber
