-- One row per landed lap row and broken rule.
WITH f AS (
  SELECT *,
    regexp_replace(CAST(DriverNumber AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g') AS dn_t,
    regexp_replace(CAST(TrackStatus AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g') AS ts_t,
    upper(regexp_replace(session_type, '^{{ws}}+|{{ws}}+$', '', 'g')) AS st
  FROM lap_feed
),
n AS (
  SELECT *, row_number() OVER (PARTITION BY series, season, round_number, st, Driver, LapNumber
                               ORDER BY row_order) AS k
  FROM f
)
SELECT row_order, 'driver_number' AS rule FROM n WHERE dn_t IS NULL OR NOT regexp_full_match(dn_t, '{{dec}}')
UNION ALL SELECT row_order, 'lap_number' FROM n WHERE LapNumber IS NULL OR isnan(LapNumber)
UNION ALL SELECT row_order, 'stint' FROM n WHERE Stint IS NULL OR isnan(Stint)
UNION ALL SELECT row_order, 'tyre_life' FROM n WHERE TyreLife IS NULL OR isnan(TyreLife)
UNION ALL SELECT row_order, 'track_status' FROM n WHERE ts_t IS NULL OR NOT regexp_full_match(ts_t, '[0-9]+')
UNION ALL SELECT row_order, 'session_type' FROM n WHERE st IS NULL OR st NOT IN ('R', 'S')
UNION ALL SELECT row_order, 'repeat' FROM n WHERE k > 1
