-- Lenient silver: every first delivery whose required numbers all parse.
WITH typed AS ({{_clean_base|partition=series, season, round_number, _st, Driver, LapNumber|order=row_order}})
{{_silver_select}}
FROM typed
WHERE NOT _bad
