-- The quickest and second quickest car in each of 25 equal parts of the lap.
WITH t AS (SELECT * FROM ({{speed_trace}})),
lengths AS (SELECT series, season, round_number, session_type, DriverNumber, max(Distance) AS length FROM t GROUP BY ALL),
cars AS (
  SELECT series, season, round_number, session_type, DriverNumber,
    least(25, greatest(1, 1 + CAST(floor(25 * Distance / length) AS BIGINT))) AS mini_sector, avg(Speed) AS speed
  FROM t JOIN lengths USING (series, season, round_number, session_type, DriverNumber)
  WHERE length > 0 GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series, season, round_number, session_type, mini_sector ORDER BY speed DESC, DriverNumber) AS place
  FROM cars
)
SELECT series, season, round_number, session_type, mini_sector, max(DriverNumber) FILTER (WHERE place = 1) AS DriverNumber,
  max(speed) FILTER (WHERE place = 1) AS speed_kmh, max(speed) FILTER (WHERE place = 2) AS second_kmh, count(*) AS cars
FROM ranked GROUP BY ALL
