-- After the whole stream, the standings equal the batch standings.
SELECT * FROM ({{driver_standings}})
