"""Profiling and audit jobs over the landed laps and calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import audit as A
from pitwall.operators import profile as P
from pitwall.operators.clean import clean_laps_lenient
from pitwall.sources.tables import read_calendar, read_lap_feed


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the landed laps."""
    return P.null_profile(read_lap_feed(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per value of the categorical silver columns."""
    return P.value_counts(clean_laps_lenient(read_lap_feed(spark, root)))


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shape of the landed laps."""
    return P.table_summary(read_lap_feed(spark, root))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Repeated lap rows under the two repeat keys."""
    return P.duplicate_count(read_lap_feed(spark, root))


def null_rows(spark: SparkSession, root: str, column: str = "LapTime") -> DataFrame:
    """Landed lap rows where ``column`` is missing."""
    return P.null_rows(read_lap_feed(spark, root), column)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Laps that arrived after their session's first delivery."""
    return A.late_deliveries(read_lap_feed(spark, root))


def lap_time_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Laps delivered again with a different lap time."""
    return A.lap_time_corrections(read_lap_feed(spark, root))


def calendar_quality(
    spark: SparkSession, root: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """How clean each season's calendar is."""
    return A.calendar_quality(read_calendar(spark, root), read_lap_feed(spark, root), as_of)
