-- Ten-second tumbling windows of car speed, aligned to the epoch.
WITH s AS (
  SELECT *, make_timestamp((epoch_us(Date) // 10000000) * 10000000) AS window_start FROM ({{_samples}})
)
SELECT series, season, round_number, session_type, DriverNumber, window_start,
  window_start + INTERVAL 10 SECOND AS window_end, count(*) AS samples, count(Speed) AS speed_samples,
  avg(Speed) AS mean_speed, max(Speed) AS max_speed
FROM s GROUP BY ALL
