-- Sessions in which each of two teammates finished ahead of the other.
WITH p AS (
  SELECT series, season, round_number, session_type, Team, DriverNumber, CAST(Position AS BIGINT) AS place
  FROM ({{round_report}})
  WHERE regexp_full_match(Position, '[0-9]+') AND Team IS NOT NULL AND DriverNumber IS NOT NULL
)
SELECT a.series, a.season, a.Team, a.DriverNumber AS driver_a, b.DriverNumber AS driver_b,
  count(DISTINCT (a.round_number, a.session_type)) AS meetings,
  count(*) FILTER (WHERE a.place < b.place) AS a_ahead,
  count(*) FILTER (WHERE a.place > b.place) AS b_ahead
FROM p a JOIN p b ON a.series = b.series AND a.season = b.season AND a.round_number = b.round_number
                  AND a.session_type = b.session_type AND a.Team = b.Team AND a.DriverNumber < b.DriverNumber
GROUP BY ALL
