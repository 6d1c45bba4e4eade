-- Landed lap rows without a lap time.
SELECT row_order, series, season, round_number, session_type, Driver, LapNumber
FROM lap_feed WHERE LapTime IS NULL
