"""Readers for the landed tables and for stored bronze, silver and gold."""

from pitwall.sources.tables import (
    read_calendar,
    read_lap_feed,
    read_results,
    read_table,
    read_telemetry,
)

__all__ = ["read_calendar", "read_lap_feed", "read_results", "read_table", "read_telemetry"]
