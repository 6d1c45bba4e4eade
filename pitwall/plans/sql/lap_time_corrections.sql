-- Laps delivered more than once with differing lap times.
WITH f AS (
  SELECT series, season, round_number,
    upper(regexp_replace(session_type, '^{{ws}}+|{{ws}}+$', '', 'g')) AS session_type,
    upper(regexp_replace(Driver, '^{{ws}}+|{{ws}}+$', '', 'g')) AS Driver,
    CASE WHEN NOT isnan(LapNumber) THEN CAST(trunc(LapNumber) AS BIGINT) END AS LapNumber,
    LapTime, row_order
  FROM lap_feed
),
g AS (
  SELECT series, season, round_number, session_type, Driver, LapNumber,
    arg_min_null(LapTime, row_order) AS first_lap_time,
    arg_max_null(LapTime, row_order) AS last_lap_time,
    count(*) AS deliveries,
    count(DISTINCT LapTime) + max(CASE WHEN LapTime IS NULL THEN 1 ELSE 0 END) AS v
  FROM f WHERE LapNumber IS NOT NULL GROUP BY ALL
)
SELECT series, season, round_number, session_type, Driver, LapNumber, first_lap_time, last_lap_time,
  deliveries, CAST(trunc((last_lap_time - first_lap_time) / 1000000.0) AS BIGINT) AS change_ms
FROM g WHERE v >= 2
