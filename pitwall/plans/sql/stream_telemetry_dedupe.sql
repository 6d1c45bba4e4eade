-- After the whole stream, one row per car sample.
SELECT series, season, round_number, session_type, DriverNumber, SessionTime, Speed FROM ({{_samples}})
