"""Ingest jobs: plan and load completed sessions from the landed feed to bronze.

``ingest_bronze`` and ``backfill_bronze`` return the manifest of a run; the
``run_*`` functions also write bronze and the manifest.  Bronze is
partitioned by ``series, season, round_number, session_type`` and written
with dynamic partition overwrite, so a run replaces exactly the sessions it
loads.  The plan reads bronze, which the run then rewrites, so it is
checkpointed first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitwall import SESSION_KEY
from pitwall.operators import ingest as I
from pitwall.session import materialize
from pitwall.sinks.exports import write_partitioned
from pitwall.sources.tables import read_calendar, read_lap_feed


def completed_schedule(
    spark: SparkSession, root: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Calendar rounds already run by ``as_of`` (default: now)."""
    return I.completed_schedule(read_calendar(spark, root), as_of)


def pending_rounds(
    spark: SparkSession, root: str, bronze: DataFrame | None = None,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """The load plan: completed sessions with laps not yet in bronze."""
    return I.pending_rounds(read_calendar(spark, root), read_lap_feed(spark, root), bronze, as_of)


def ingest_bronze(
    spark: SparkSession, root: str, bronze: DataFrame | None = None,
    as_of: dt.datetime | str | None = None, force: bool = False,
    skip_existing: bool = True, require_data: bool = True,
) -> DataFrame:
    """Manifest of one incremental load (newest qualifying round per season and type)."""
    plan = I.load_plan(
        read_calendar(spark, root), read_lap_feed(spark, root), bronze, as_of,
        force, skip_existing, require_data,
    )
    return I.manifest(plan, as_of)


def backfill_bronze(
    spark: SparkSession, root: str, bronze: DataFrame | None = None,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Manifest of a load of every pending session at once."""
    pend = I.pending_rounds(read_calendar(spark, root), read_lap_feed(spark, root), bronze, as_of)
    return I.manifest(pend, as_of)


def read_bronze(spark: SparkSession, bronze_root: str) -> DataFrame | None:
    """Bronze written by earlier runs, or ``None`` if there is none yet."""
    try:
        df = spark.read.parquet(bronze_root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    kinds = {"series": "string", "season": "long", "round_number": "long"}
    return df.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items()})


class IngestFailed(RuntimeError):
    """Raised after the manifest is saved when a planned session had no data."""


def run_ingest(
    spark: SparkSession, root: str, bronze_root: str, manifest_root: str,
    as_of: dt.datetime | str | None = None, force: bool = False,
    skip_existing: bool = True, require_data: bool = True, backfill: bool = False,
) -> DataFrame:
    """Load planned sessions of a landing folder into bronze; see :func:`load_sessions`."""
    return load_sessions(
        read_calendar(spark, root), read_lap_feed(spark, root), bronze_root, manifest_root,
        as_of, force, skip_existing, require_data, backfill,
    )


def load_sessions(
    calendar: DataFrame, feed: DataFrame, bronze_root: str, manifest_root: str,
    as_of: dt.datetime | str | None = None, force: bool = False,
    skip_existing: bool = True, require_data: bool = True, backfill: bool = False,
) -> DataFrame:
    """Load planned sessions into bronze and save the run's manifest.

    Returns the manifest.  Raises :class:`IngestFailed` after saving it if
    any planned session failed.  A rerun after a stop sees the sessions that
    were committed and, under ``skip_existing``, does not load them again.
    """
    spark = feed.sparkSession
    if I.completed_schedule(calendar, as_of).isEmpty():
        raise IngestFailed("the calendar has no completed round by the run clock")
    bronze = read_bronze(spark, bronze_root)
    if backfill:
        plan = I.pending_rounds(calendar, feed, bronze, as_of)
    else:
        plan = I.load_plan(calendar, feed, bronze, as_of, force, skip_existing, require_data)
    plan = materialize(plan.select(*SESSION_KEY, "event_name", "landed_rows"))
    man = materialize(I.manifest(plan, as_of))
    rows = I.laps_to_load(feed, plan, as_of)
    if not rows.isEmpty():
        write_partitioned(rows, bronze_root, SESSION_KEY)
    if not man.isEmpty():
        write_partitioned(man, manifest_root, ["series", "season", "session_type"])
    failed = man.where(F.col("status").startswith("failed")).count()
    if failed:
        raise IngestFailed(f"{failed} planned session(s) had no landed laps")
    return man
