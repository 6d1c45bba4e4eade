-- Per lap with samples: counts, speeds and usage shares.
SELECT series, season, round_number, session_type, DriverNumber, LapNumber, count(*) AS samples,
  max(Speed) AS max_speed, avg(Speed) AS mean_speed,
  (count(*) FILTER (WHERE Throttle >= 98 AND Throttle <= 100))::DOUBLE
    / nullif(count(*) FILTER (WHERE Throttle <= 100), 0) AS full_throttle_share,
  (count(*) FILTER (WHERE Brake))::DOUBLE / count(*) AS brake_share,
  (count(*) FILTER (WHERE DRS IN (10, 12, 14)))::DOUBLE / count(*) AS drs_open_share
FROM ({{_placed}}) GROUP BY ALL
