-- Series and seasons with a kept lap whose required numbers cannot be read.
SELECT DISTINCT series, season
FROM ({{_clean_base|partition=series, season, round_number, _st, Driver, LapNumber|order=row_order}})
WHERE _bad
