-- Laps per session under safety car, virtual safety car, red or yellow.
WITH t AS (
  SELECT rl.series, rl.season, rl.round_number, rl.session_type, rl.LapNumber,
    coalesce(regexp_replace(CAST(f.TrackStatus AS VARCHAR), '^{{ws}}+|{{ws}}+$', '', 'g'), '') AS txt
  FROM ({{_race_laps}}) rl JOIN lap_feed f ON f.row_order = rl.row_order
),
l AS (
  SELECT series, season, round_number, session_type, LapNumber,
    bool_or(contains(txt, '4')) AS sc, bool_or(contains(txt, '6') OR contains(txt, '7')) AS vsc,
    bool_or(contains(txt, '5')) AS red, bool_or(contains(txt, '2')) AS yellow
  FROM t GROUP BY ALL
)
SELECT series, season, round_number, session_type, count(*) AS laps,
  count(*) FILTER (WHERE sc) AS sc_laps, count(*) FILTER (WHERE vsc) AS vsc_laps,
  count(*) FILTER (WHERE red) AS red_laps, count(*) FILTER (WHERE yellow) AS yellow_laps
FROM l GROUP BY ALL
