-- First deliveries with unreadable required numbers, and which ones.
WITH typed AS ({{_clean_base|partition=series, season, round_number, _st, Driver, LapNumber|order=row_order}})
SELECT row_order, series, season, round_number, _st AS session_type,
  upper(regexp_replace(Driver, '^{{ws}}+|{{ws}}+$', '', 'g')) AS Driver,
  list_filter([CASE WHEN dn IS NULL THEN 'DriverNumber' END,
               CASE WHEN ln IS NULL THEN 'LapNumber' END,
               CASE WHEN sn IS NULL THEN 'Stint' END,
               CASE WHEN tl IS NULL THEN 'TyreLife' END,
               CASE WHEN ts IS NULL THEN 'TrackStatus' END], lambda x: x IS NOT NULL) AS bad_columns
FROM typed
WHERE _bad
