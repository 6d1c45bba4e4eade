-- Calendar rounds already run by the current clock.
SELECT * FROM ({{_completed}})
