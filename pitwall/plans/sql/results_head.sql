-- Top five of each session's latest official classification.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY series, season, round_number, session_type
                               ORDER BY Position ASC NULLS LAST, car ASC NULLS FIRST) AS result_rank
  FROM ({{_latest_results}})
)
SELECT series, season, round_number, session_type, result_rank, Abbreviation, TeamName, Position
FROM r WHERE result_rank <= 5
