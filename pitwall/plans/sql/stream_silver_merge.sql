-- After the whole stream, silver equals lenient silver over every landed row.
SELECT * FROM ({{clean_laps_lenient}})
