-- Strict silver with the repeat key that leaves out the session type.
WITH typed AS ({{_clean_base|partition=series, season, round_number, Driver, LapNumber|order=_st ASC NULLS LAST, row_order}}),
bad AS (SELECT DISTINCT series, season FROM typed WHERE _bad)
{{_silver_select}}
FROM typed
WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.series = typed.series AND bad.season = typed.season)
