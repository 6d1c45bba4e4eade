"""pitwall: lap-timing analytics on Spark.

Turns landed motor-racing lap feeds, calendars, official results and car
telemetry into bronze, silver and gold tables: cleaned laps, per-session
classifications with points, championship standings, website documents,
profiles of the raw feed, lap and telemetry analytics, streaming views and
rating models.  Every job is a DataFrame plan over any number of series and
seasons at once.
"""

SESSION_KEY = ["series", "season", "round_number", "session_type"]
SEASON_KEY = ["series", "season"]

__all__ = ["SESSION_KEY", "SEASON_KEY"]
