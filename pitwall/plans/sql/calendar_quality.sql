-- Per season: calendar repeats, testing events, bad dates and completed rounds without laps.
WITH d AS (
  SELECT series, season, RoundNumber, EventName, Country, Location, EventDate, EventFormat, is_testing,
    count(*) AS c
  FROM race_calendar GROUP BY ALL
),
dd AS (
  SELECT *, regexp_replace(EventDate, '^{{ws}}+|{{ws}}+$', '', 'g') AS t FROM d
),
per AS (
  SELECT series, season, sum(c) AS rows, sum(c - 1) AS repeated_rows,
    count(*) FILTER (WHERE is_testing) AS testing_events,
    count(*) FILTER (WHERE NOT coalesce(
      (regexp_full_match(t, '\d{4}-\d{2}-\d{2}') AND TRY_STRPTIME(t, '%Y-%m-%d') IS NOT NULL)
      OR (regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') AND TRY_STRPTIME(t, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
      OR (regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') AND TRY_STRPTIME(left(t, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL),
      false)) AS bad_dates,
    count(DISTINCT RoundNumber) AS rounds
  FROM dd GROUP BY ALL
),
miss AS (
  SELECT c.series, c.season, count(*) AS n
  FROM ({{_completed}}) c
  WHERE NOT EXISTS (SELECT 1 FROM lap_feed f WHERE f.series = c.series AND f.season = c.season
                      AND f.round_number = c.round_number)
  GROUP BY ALL
)
SELECT per.series, per.season, CAST(rows AS BIGINT) AS rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
  testing_events, bad_dates, rounds, coalesce(miss.n, 0) AS completed_without_laps
FROM per LEFT JOIN miss ON miss.series = per.series AND miss.season = per.season
