-- Strict silver: first delivery per session-aware key; seasons with a bad
-- required number are left out.
WITH typed AS ({{_clean_base|partition=series, season, round_number, _st, Driver, LapNumber|order=row_order}}),
bad AS (SELECT DISTINCT series, season FROM typed WHERE _bad)
{{_silver_select}}
FROM typed
WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.series = typed.series AND bad.season = typed.season)
