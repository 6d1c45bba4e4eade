"""Audits of deliveries and calendars: late laps, corrections, calendar quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SEASON_KEY
from pitwall.functions.numbers import truncate_to_long
from pitwall.functions.text import clean_text, strip_text
from pitwall.functions.timeparse import parse_event_date
from pitwall.operators.ingest import completed_schedule


def late_deliveries(feed: DataFrame) -> DataFrame:
    """Rows landed after their session's first delivery: how late and what kind.

    ``kind`` is ``new`` for the first delivery of its lap, ``same`` when the
    lap's first delivery had an equal lap time (nulls equal), else
    ``changed``.  The only window is per lap key (one lap's deliveries).
    """
    df = feed.select(
        "row_order", "series", "season", "round_number",
        clean_text("session_type").alias("session_type"), "Driver", "LapNumber", "LapTime",
        strip_text("ingested_at_utc").try_cast("timestamp").alias("_at"),
    )
    session = ["series", "season", "round_number", "session_type"]
    # Earliest landing per session: a partial aggregate joined back (one row
    # per session), rather than a window holding a whole session.
    first_at = df.groupBy(*session).agg(F.min("_at").alias("_first_at")).select(
        *[F.col(c).alias(f"_s_{c}") for c in session], "_first_at"
    )
    lap_w = Window.partitionBy(
        "series", "season", "round_number", "session_type", "Driver", "LapNumber"
    ).orderBy("row_order")
    joined = df.join(first_at, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in session])
    marked = joined.select(
        *df.columns, "_first_at",
        F.row_number().over(lap_w).alias("_n"),
        F.first("LapTime").over(lap_w).alias("_first_time"),
    )
    late = marked.where(F.col("_at") > F.col("_first_at"))
    kind = (
        F.when(F.col("_n") == 1, "new")
        .when(F.col("_first_time").eqNullSafe(F.col("LapTime")), "same")
        .otherwise("changed")
    )
    delay = F.expr("(unix_micros(_at) - unix_micros(_first_at)) div 1000000")
    return late.select(
        "row_order", "series", "season", "round_number", "session_type",
        clean_text("Driver").alias("Driver"),
        truncate_to_long("LapNumber").alias("LapNumber"),
        delay.cast("long").alias("delay_seconds"), kind.alias("kind"),
    )


def lap_time_corrections(feed: DataFrame) -> DataFrame:
    """Laps delivered more than once with differing lap times (null is a value)."""
    df = feed.select(
        "series", "season", "round_number",
        clean_text("session_type").alias("session_type"),
        clean_text("Driver").alias("Driver"),
        truncate_to_long("LapNumber").alias("LapNumber"), "LapTime", "row_order",
    ).where(F.col("LapNumber").isNotNull())
    agg = df.groupBy(
        "series", "season", "round_number", "session_type", "Driver", "LapNumber"
    ).agg(
        (F.countDistinct("LapTime") + F.max(F.col("LapTime").isNull()).cast("int")).alias("_v"),
        F.min_by("LapTime", "row_order").alias("first_lap_time"),
        F.max_by("LapTime", "row_order").alias("last_lap_time"),
        F.count(F.lit(1)).cast("long").alias("deliveries"),
    )
    return agg.where(F.col("_v") >= 2).select(
        "series", "season", "round_number", "session_type", "Driver", "LapNumber",
        "first_lap_time", "last_lap_time", "deliveries",
        F.expr("(last_lap_time - first_lap_time) div 1000000").cast("long").alias("change_ms"),
    )


def calendar_quality(
    calendar: DataFrame, feed: DataFrame, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Per series and season: repeats, testing events, bad dates and completed
    rounds that never got laps."""
    cols = calendar.columns
    distinct_rows = calendar.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    per_season = distinct_rows.groupBy(*SEASON_KEY).agg(
        F.sum("_c").cast("long").alias("rows"),
        F.sum(F.col("_c") - 1).cast("long").alias("repeated_rows"),
        F.count_if(F.col("is_testing")).cast("long").alias("testing_events"),
        F.count_if(parse_event_date("EventDate").isNull()).cast("long").alias("bad_dates"),
        F.countDistinct("RoundNumber").cast("long").alias("rounds"),
    )
    completed = completed_schedule(calendar, as_of).select(*SEASON_KEY, "round_number")
    landed = feed.select(*SEASON_KEY, "round_number").distinct()
    missing = completed.join(landed, [*SEASON_KEY, "round_number"], "left_anti").groupBy(
        *SEASON_KEY
    ).agg(F.count(F.lit(1)).cast("long").alias("completed_without_laps"))
    return per_season.join(missing, SEASON_KEY, "left").select(
        *SEASON_KEY, "rows", "repeated_rows", "testing_events", "bad_dates", "rounds",
        F.coalesce("completed_without_laps", F.lit(0)).cast("long").alias("completed_without_laps"),
    )
