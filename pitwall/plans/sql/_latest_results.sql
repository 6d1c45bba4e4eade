-- Latest published version of each session, exact copies once, car number parsed.
WITH d AS (
  SELECT DISTINCT ON (series, season, round_number, session_type, DriverNumber, published_at) *
  FROM session_results
),
l AS (
  SELECT *, max(published_at) OVER (PARTITION BY series, season, round_number, session_type) AS latest
  FROM d
)
SELECT *,
  CASE WHEN regexp_full_match(regexp_replace(CAST(DriverNumber AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g'), '{{dec}}')
       THEN CAST(trunc(CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS car,
  count(*) OVER (PARTITION BY series, season, round_number, session_type) AS version_size
FROM l WHERE published_at = latest
