-- Every landed row once, session type cleaned into R or S.
SELECT row_order, series, season, round_number,
  CASE WHEN upper(regexp_replace(session_type, '^{{ws}}+|{{ws}}+$', '', 'g')) IN ('R', 'S')
       THEN upper(regexp_replace(session_type, '^{{ws}}+|{{ws}}+$', '', 'g')) ELSE 'R' END AS session_type,
  Driver, LapNumber, LapTime, ingested_at_utc
FROM lap_feed
