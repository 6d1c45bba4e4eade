-- Three fastest cars through each speed trap of each session.
WITH rl AS ({{_race_laps}}),
u AS (
  SELECT series, season, round_number, session_type, DriverNumber, 'I1' AS trap, SpeedI1 AS v FROM rl
  UNION ALL SELECT series, season, round_number, session_type, DriverNumber, 'I2', SpeedI2 FROM rl
  UNION ALL SELECT series, season, round_number, session_type, DriverNumber, 'FL', SpeedFL FROM rl
  UNION ALL SELECT series, season, round_number, session_type, DriverNumber, 'ST', SpeedST FROM rl
),
c AS (
  SELECT series, season, round_number, session_type, trap, DriverNumber, max(v) AS top_speed
  FROM u WHERE v IS NOT NULL AND DriverNumber IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY series, season, round_number, session_type, trap
                               ORDER BY top_speed DESC, DriverNumber) AS trap_rank
  FROM c
)
SELECT series, season, round_number, session_type, trap, trap_rank, DriverNumber, top_speed
FROM r WHERE trap_rank <= 3
