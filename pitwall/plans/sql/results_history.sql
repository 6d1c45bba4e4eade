-- Runs of versions that say the same of a car; the difference of two counts is constant within a run.
WITH r AS (
  SELECT DISTINCT series, season, round_number, session_type, DriverNumber, published_at, Abbreviation, TeamName,
    CASE WHEN NOT isnan(Position) THEN Position END AS Position, ClassifiedPosition, Status
  FROM session_results
),
v AS (
  SELECT *, row_number() OVER w AS version, lead(published_at) OVER w AS replaced_at
  FROM (SELECT DISTINCT series, season, round_number, session_type, published_at FROM r)
  WINDOW w AS (PARTITION BY series, season, round_number, session_type ORDER BY published_at)
),
n AS (
  SELECT r.*, version, replaced_at, version - row_number() OVER (
    PARTITION BY series, season, round_number, session_type, DriverNumber, Abbreviation, TeamName, Position, ClassifiedPosition, Status
    ORDER BY version) AS run
  FROM r JOIN v USING (series, season, round_number, session_type, published_at)
)
SELECT series, season, round_number, session_type, DriverNumber, min(published_at) AS valid_from,
  arg_max(struct_pack(t := replaced_at), version).t AS valid_to,
  Abbreviation, TeamName, Position, ClassifiedPosition, Status
FROM n GROUP BY series, season, round_number, session_type, DriverNumber, run, Abbreviation, TeamName, Position, ClassifiedPosition, Status
