-- After the whole stream, the ten-second windows equal the batch windows.
SELECT * FROM ({{telemetry_speed_windows}})
