-- Clean telemetry: one row per car sample.
SELECT * FROM ({{_samples}})
