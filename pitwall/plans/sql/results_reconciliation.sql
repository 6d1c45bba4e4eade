-- Lap-derived against official places per session and car.
WITH o AS (
  SELECT series, season, round_number, session_type, car AS DriverNumber,
    min(CASE WHEN NOT isnan(Position) THEN CAST(trunc(Position) AS BIGINT) END) AS official_place
  FROM ({{_latest_results}}) WHERE car IS NOT NULL GROUP BY ALL
),
d AS (
  SELECT series, season, round_number, session_type, DriverNumber,
    arg_min_null(CASE WHEN regexp_full_match(Position, '[0-9]+') THEN CAST(Position AS BIGINT) END,
                 (LapNumber = 0, report_rank)) AS derived_place
  FROM ({{round_report}}) WHERE DriverNumber IS NOT NULL GROUP BY ALL
)
SELECT coalesce(o.series, d.series) AS series, coalesce(o.season, d.season) AS season,
  coalesce(o.round_number, d.round_number) AS round_number,
  coalesce(o.session_type, d.session_type) AS session_type,
  coalesce(o.DriverNumber, d.DriverNumber) AS DriverNumber, o.official_place, d.derived_place,
  CASE WHEN d.DriverNumber IS NULL THEN 'only_official'
       WHEN o.DriverNumber IS NULL THEN 'only_laps'
       WHEN o.official_place IS NOT DISTINCT FROM d.derived_place THEN 'match'
       ELSE 'differs' END AS outcome
FROM o FULL JOIN d ON o.series = d.series AND o.season = d.season AND o.round_number = d.round_number
                  AND o.session_type = d.session_type AND o.DriverNumber = d.DriverNumber
