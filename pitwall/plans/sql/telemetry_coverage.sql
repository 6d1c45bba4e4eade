-- Per session and car: laps, laps with samples, samples and samples on no lap.
WITH sp AS (SELECT * FROM ({{_spans}}) WHERE DriverNumber IS NOT NULL),
pl AS ({{_placed}}),
laps AS (SELECT series, season, round_number, session_type, DriverNumber, count(*) AS laps FROM sp GROUP BY ALL),
smp AS (SELECT series, season, round_number, session_type, DriverNumber, count(*) AS samples FROM ({{_samples}}) GROUP BY ALL),
onl AS (SELECT series, season, round_number, session_type, DriverNumber, count(*) AS on_lap,
               count(DISTINCT (LapNumber, LapStartTime)) AS laps_with_samples FROM pl GROUP BY ALL),
k AS (
  SELECT series, season, round_number, session_type, DriverNumber FROM laps
  UNION SELECT series, season, round_number, session_type, DriverNumber FROM smp
)
SELECT k.series, k.season, k.round_number, k.session_type, k.DriverNumber,
  coalesce(laps.laps, 0) AS laps, coalesce(onl.laps_with_samples, 0) AS laps_with_samples,
  coalesce(smp.samples, 0) AS samples, coalesce(smp.samples, 0) - coalesce(onl.on_lap, 0) AS outside_samples
FROM k
LEFT JOIN laps ON laps.series IS NOT DISTINCT FROM k.series AND laps.season IS NOT DISTINCT FROM k.season AND laps.round_number IS NOT DISTINCT FROM k.round_number AND laps.session_type IS NOT DISTINCT FROM k.session_type AND laps.DriverNumber IS NOT DISTINCT FROM k.DriverNumber
LEFT JOIN smp ON smp.series IS NOT DISTINCT FROM k.series AND smp.season IS NOT DISTINCT FROM k.season AND smp.round_number IS NOT DISTINCT FROM k.round_number AND smp.session_type IS NOT DISTINCT FROM k.session_type AND smp.DriverNumber IS NOT DISTINCT FROM k.DriverNumber
LEFT JOIN onl ON onl.series IS NOT DISTINCT FROM k.series AND onl.season IS NOT DISTINCT FROM k.season AND onl.round_number IS NOT DISTINCT FROM k.round_number AND onl.session_type IS NOT DISTINCT FROM k.session_type AND onl.DriverNumber IS NOT DISTINCT FROM k.DriverNumber
