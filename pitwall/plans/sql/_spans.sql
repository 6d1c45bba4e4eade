-- Lap spans: first delivery per session, car and stored lap number.
SELECT * FROM (
  SELECT series, season, round_number,
    upper(regexp_replace(session_type, '^{{ws}}+|{{ws}}+$', '', 'g')) AS session_type,
    CASE WHEN regexp_full_match(regexp_replace(CAST(DriverNumber AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g'), '{{dec}}')
         THEN CAST(trunc(CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS DriverNumber,
    LapNumber AS lap_key,
    CASE WHEN NOT isnan(LapNumber) THEN CAST(trunc(LapNumber) AS BIGINT) END AS LapNumber,
    LapStartTime, "Time", LapTime, row_order
  FROM lap_feed
)
QUALIFY row_number() OVER (PARTITION BY series, season, round_number, session_type, DriverNumber, lap_key
                           ORDER BY row_order) = 1
