-- First delivery per lap on the chosen key, typed, with the bad-number flag.
-- Placeholders: {{ws}} white-space class, {{dec}} decimal pattern,
-- {{partition}} repeat key, {{order}} tie order.
SELECT *,
       (dn IS NULL OR ln IS NULL OR sn IS NULL OR tl IS NULL OR ts IS NULL) AS _bad
FROM (
  SELECT k.*,
    CASE WHEN regexp_full_match(regexp_replace(CAST(DriverNumber AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g'), '{{dec}}')
         THEN CAST(trunc(CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS dn,
    CASE WHEN NOT isnan(LapNumber) THEN CAST(trunc(LapNumber) AS BIGINT) END AS ln,
    CASE WHEN NOT isnan(Stint) THEN CAST(trunc(Stint) AS BIGINT) END AS sn,
    CASE WHEN NOT isnan(TyreLife) THEN CAST(trunc(TyreLife) AS BIGINT) END AS tl,
    CASE WHEN regexp_full_match(regexp_replace(CAST(TrackStatus AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g'), '{{dec}}')
         THEN CAST(trunc(CAST(regexp_replace(CAST(TrackStatus AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS ts
  FROM (
    SELECT f.* FROM (
      SELECT *, upper(regexp_replace(session_type, '^{{ws}}+|{{ws}}+$', '', 'g')) AS _st FROM lap_feed
    ) f
    QUALIFY row_number() OVER (PARTITION BY {{partition}} ORDER BY {{order}}) = 1
  ) k
) p
