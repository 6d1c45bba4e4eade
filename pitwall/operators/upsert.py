"""Incremental silver: rebuild only the sessions that received new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import clean_text
from pitwall.operators.clean import clean_laps_lenient

SESSION_OF_FEED = ["series", "season", "round_number", "_st"]


def touched_sessions(new_rows: DataFrame) -> DataFrame:
    """Sessions (cleaned session type) that received at least one new row."""
    return new_rows.select(
        "series", "season", "round_number", clean_text("session_type").alias("_st")
    ).distinct()


def rows_of_sessions(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """All landed rows of the given sessions, old and new."""
    keyed = feed.withColumn("_st", clean_text("session_type"))
    cond = [keyed[c].eqNullSafe(sessions[c]) for c in SESSION_OF_FEED]
    return keyed.join(sessions, cond, "left_semi").drop("_st")


def merge_silver(existing: DataFrame, feed: DataFrame, watermark: int) -> DataFrame:
    """Existing silver with every session touched after ``watermark`` rebuilt.

    Repeat removal works within a session, so rebuilding a touched session
    from all of its rows gives exactly what a full rebuild would, and merging
    the same rows twice changes nothing.
    """
    touched = touched_sessions(feed.where(F.col("row_order") > watermark))
    rebuilt = clean_laps_lenient(rows_of_sessions(feed, touched))
    t = touched.withColumnRenamed("_st", "session_type")
    cond = [existing[c].eqNullSafe(t[c]) for c in ["series", "season", "round_number", "session_type"]]
    kept = existing.join(t, cond, "left_anti")
    return kept.unionByName(rebuilt)
