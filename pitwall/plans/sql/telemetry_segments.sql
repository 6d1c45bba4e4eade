-- Recording segments split where samples stop for more than two seconds.
WITH m AS (
  SELECT *, CASE WHEN lag(SessionTime) OVER w IS NULL OR SessionTime - lag(SessionTime) OVER w > 2000000000
                 THEN 1 ELSE 0 END AS nw
  FROM ({{_samples}})
  WINDOW w AS (PARTITION BY series, season, round_number, session_type, DriverNumber ORDER BY SessionTime)
),
s AS (
  SELECT *, sum(nw) OVER (PARTITION BY series, season, round_number, session_type, DriverNumber
                          ORDER BY SessionTime ROWS UNBOUNDED PRECEDING) AS segment_no
  FROM m
)
SELECT series, season, round_number, session_type, DriverNumber, CAST(segment_no AS BIGINT) AS segment_no,
  min(SessionTime) AS start_ns, max(SessionTime) AS end_ns, count(*) AS samples
FROM s GROUP BY ALL
