"""The landed input tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a root folder
(a single file or a folder of part files).  Reading goes through the plain
Parquet source so that column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table by name."""
    return spark.read.parquet(table_path(root, name))


def read_lap_feed(spark: SparkSession, root: str) -> DataFrame:
    """Landed laps, one row per delivered lap (bronze as landed)."""
    return read_table(spark, root, "lap_feed")


def read_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Race calendar, one row per listed event."""
    return read_table(spark, root, "race_calendar")


def read_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Car telemetry samples."""
    return read_table(spark, root, "car_telemetry")


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """Official published session classifications."""
    return read_table(spark, root, "session_results")
