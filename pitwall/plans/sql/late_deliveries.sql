-- Rows landed after their session's first delivery: delay and kind.
WITH f AS (
  SELECT *, upper(regexp_replace(session_type, '^{{ws}}+|{{ws}}+$', '', 'g')) AS st,
    TRY_CAST(regexp_replace(ingested_at_utc, '^{{ws}}+|{{ws}}+$', '', 'g') AS TIMESTAMPTZ) AS arrived
  FROM lap_feed
),
m AS (
  SELECT *, min(arrived) OVER (PARTITION BY series, season, round_number, st) AS first_at,
    row_number() OVER k AS n, first_value(LapTime) OVER k AS first_time
  FROM f
  WINDOW k AS (PARTITION BY series, season, round_number, st, Driver, LapNumber ORDER BY row_order)
)
SELECT row_order, series, season, round_number, st AS session_type,
  upper(regexp_replace(Driver, '^{{ws}}+|{{ws}}+$', '', 'g')) AS Driver,
  CASE WHEN NOT isnan(LapNumber) THEN CAST(trunc(LapNumber) AS BIGINT) END AS LapNumber,
  CAST((epoch_us(arrived) - epoch_us(first_at)) // 1000000 AS BIGINT) AS delay_seconds,
  CASE WHEN n = 1 THEN 'new' WHEN first_time IS NOT DISTINCT FROM LapTime THEN 'same' ELSE 'changed' END AS kind
FROM m WHERE arrived > first_at
