"""DataFrame-to-DataFrame operators over laps, reports, standings and telemetry."""
