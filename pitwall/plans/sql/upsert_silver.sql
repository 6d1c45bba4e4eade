-- Merged silver equals lenient silver over every landed row, whatever the watermark.
SELECT * FROM ({{clean_laps_lenient}})
