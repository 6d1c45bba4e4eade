-- Completed calendar rounds by the current clock, one row per round.
WITH c AS (
  SELECT *, regexp_replace(EventDate, '^{{ws}}+|{{ws}}+$', '', 'g') AS d FROM race_calendar
  WHERE NOT is_testing AND RoundNumber IS NOT NULL
),
p AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}') THEN TRY_STRPTIME(d, '%Y-%m-%d')
      WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}') THEN TRY_STRPTIME(d, '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00') THEN TRY_STRPTIME(left(d, 19), '%Y-%m-%d %H:%M:%S')
    END AS event_date
  FROM c
)
SELECT series, season, RoundNumber AS round_number,
  arg_min(EventName, (event_date, EventName)) AS event_name, min(event_date) AS event_date,
  arg_min(EventFormat = 'sprint_qualifying', (event_date, EventName, EventFormat = 'sprint_qualifying')) AS sprint
FROM p WHERE event_date IS NOT NULL AND event_date <= CAST(now() AT TIME ZONE 'UTC' AS TIMESTAMP)
GROUP BY ALL
