-- Classification of every session from strict silver.
WITH silver AS ({{clean_laps}}),
typed AS (
  SELECT series, season, round_number,
         CASE WHEN session_type IN ('R', 'S') THEN session_type ELSE 'R' END AS session_type,
         event_name, Driver, DriverNumber, Team, LapNumber, "Time", LapTime, Position, row_order
  FROM silver
),
laps AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY series, season, round_number, session_type, Driver, LapNumber ORDER BY row_order) = 1
),
last AS (
  SELECT * FROM laps
  QUALIFY row_number() OVER (PARTITION BY series, season, round_number, session_type, DriverNumber
                             ORDER BY "Time" DESC NULLS LAST, row_order) = 1
),
pb AS (
  SELECT series, season, round_number, session_type, DriverNumber, min(LapTime) AS PersonalBest
  FROM laps GROUP BY ALL
),
fl AS (
  SELECT series, season, round_number, session_type,
         arg_min(DriverNumber, (PersonalBest, DriverNumber)) AS fastest
  FROM pb WHERE PersonalBest IS NOT NULL GROUP BY ALL
),
roster AS (SELECT DISTINCT series, season, session_type, Driver, DriverNumber, Team FROM laps),
sess AS (
  SELECT series, season, round_number, session_type, arg_min(event_name, DriverNumber) AS event_name
  FROM last GROUP BY ALL
),
stubs AS (
  SELECT s.series, s.season, s.round_number, s.session_type, s.event_name,
         r.Driver, r.DriverNumber, r.Team, CAST(0 AS BIGINT) AS LapNumber,
         CAST(NULL AS BIGINT) AS "Time", CAST(NULL AS DOUBLE) AS Position
  FROM sess s JOIN roster r ON s.series = r.series AND s.season = r.season AND s.session_type = r.session_type
  WHERE NOT EXISTS (
    SELECT 1 FROM last l
    WHERE l.series = s.series AND l.season = s.season AND l.round_number = s.round_number
      AND l.session_type = s.session_type AND l.Driver IS NOT DISTINCT FROM r.Driver
      AND l.DriverNumber IS NOT DISTINCT FROM r.DriverNumber AND l.Team IS NOT DISTINCT FROM r.Team)
),
all_rows AS (
  SELECT series, season, round_number, session_type, event_name, Driver, DriverNumber, Team,
         CAST(LapNumber AS BIGINT) AS LapNumber, "Time", Position FROM last
  UNION ALL
  SELECT * FROM stubs
),
scored AS (
  SELECT a.*, CAST(trunc(a.Position) AS BIGINT) AS place, pb.PersonalBest, fl.fastest
  FROM all_rows a
  LEFT JOIN pb ON pb.series = a.series AND pb.season = a.season AND pb.round_number = a.round_number
              AND pb.session_type = a.session_type AND pb.DriverNumber = a.DriverNumber
  LEFT JOIN fl ON fl.series = a.series AND fl.season = a.season AND fl.round_number = a.round_number
              AND fl.session_type = a.session_type
)
SELECT series, season, round_number, session_type, event_name, Driver, DriverNumber, Team, LapNumber,
  CASE WHEN place IS NOT NULL THEN CAST(place AS VARCHAR)
       WHEN PersonalBest IS NOT NULL THEN 'DNF' ELSE 'DNS' END AS Position,
  CAST(CASE WHEN session_type = 'R' THEN
         CASE WHEN place BETWEEN 1 AND 10 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][place] ELSE 0 END
       ELSE CASE WHEN place BETWEEN 1 AND 8 THEN [8, 7, 6, 5, 4, 3, 2, 1][place] ELSE 0 END END AS BIGINT) AS Points,
  PersonalBest,
  coalesce(fastest = DriverNumber, false) AS IsFastestLap,
  row_number() OVER (PARTITION BY series, season, round_number, session_type
                     ORDER BY coalesce(place, 100), "Time" DESC NULLS LAST, DriverNumber ASC NULLS LAST,
                              Team ASC NULLS LAST, Driver ASC NULLS LAST) AS report_rank
FROM scored
