-- Once both streams have ended: the batch summary.
{{lap_telemetry_summary}}
