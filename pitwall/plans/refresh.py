"""The run after a race weekend: landed laps to published leaders, in four stages.

``load`` stores newly landed sessions in bronze, ``silver`` cleans the seasons whose
bronze has changed, ``gold`` writes their reports and standings, and ``publish`` their
leader documents.  Each stage compares what the one before has stored with what it has
done itself, and notes its own work last.  So a run that was stopped goes on where it
was, each stage can run alone, and a run without news writes nothing.

Under the folder of a store: ``bronze/``, ``manifest/``, ``silver/``, ``gold/`` and
``progress/``, which has the version of every season that each stage has seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import SEASON_KEY, SESSION_KEY
from pitwall.operators.ingest import season_progress
from pitwall.operators.report import round_report
from pitwall.plans import gold, silver
from pitwall.plans.ingest import load_sessions, read_bronze
from pitwall.session import materialize
from pitwall.sources.stored import read_reports, read_standings
from pitwall.streaming.storage import overwrite_partitions, read_or_none, rows_in

STAGES = ["load", "silver", "gold", "publish"]

_PROGRESS = "series string, season long, version long, refused boolean, stage string"


def _progress(spark: SparkSession, store: str, stage: str) -> DataFrame:
    """Version of each season that ``stage`` has done last, and whether it refused it."""
    found = read_or_none(spark, f"{store}/progress")
    if found is None:
        found = spark.createDataFrame([], _PROGRESS)
    return found.where(F.col("stage") == stage).select(F.col("series").cast("string"), F.col("season").cast("long"), "version", "refused")


def _note(store: str, stage: str, seasons: DataFrame) -> None:
    rows = seasons.select(*SEASON_KEY, "version", "refused", F.lit(stage).alias("stage"))
    overwrite_partitions(rows, f"{store}/progress", ["stage", *SEASON_KEY])


def _due(given: DataFrame, done: DataFrame) -> DataFrame:
    """Seasons whose version is not the one done."""
    done = done.select(*SEASON_KEY, F.col("version").alias("done"))
    due = given.join(done, SEASON_KEY, "left").where(~F.col("version").eqNullSafe(F.col("done")))
    return materialize(due.select(*SEASON_KEY, "version", "refused"))


def load(calendar: DataFrame, feed: DataFrame, store: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Store every pending session in bronze; returns its manifest."""
    return load_sessions(calendar, feed, f"{store}/bronze", f"{store}/manifest", as_of, backfill=True)


def clean(spark: SparkSession, store: str) -> DataFrame:
    """Rebuild silver where bronze has changed; returns the seasons, with those refused marked.

    A refused season keeps the silver it had.
    """
    bronze = read_bronze(spark, f"{store}/bronze")
    if bronze is None:
        return spark.createDataFrame([], _PROGRESS).drop("stage")
    sessions = bronze.groupBy(*SESSION_KEY, "loaded_at_utc").count()
    version = F.bit_xor(F.xxhash64(*sessions.columns)).alias("version")
    due = _due(sessions.groupBy(*SEASON_KEY).agg(version, F.lit(False).alias("refused")), _progress(spark, store, "silver"))
    if due.isEmpty():
        return due
    bad = silver.write_silver(rows_in(bronze, due, SEASON_KEY), f"{store}/silver").withColumn("bad", F.lit(True))
    done = materialize(due.drop("refused").join(bad, SEASON_KEY, "left").select(*SEASON_KEY, "version", F.coalesce("bad", F.lit(False)).alias("refused")))
    _note(store, "silver", done)
    return done


def score(spark: SparkSession, store: str) -> DataFrame:
    """Write reports and standings of the seasons whose silver has changed; returns the seasons."""
    due = _due(_progress(spark, store, "silver").where("not refused"), _progress(spark, store, "gold"))
    if not due.isEmpty():
        laps = rows_in(silver.read_silver(spark, f"{store}/silver"), due, SEASON_KEY)
        gold.write_tables(materialize(round_report(laps)), f"{store}/gold")
        _note(store, "gold", due)
    return due


def publish(spark: SparkSession, store: str, now: dt.datetime | str | None = None, **words: str) -> DataFrame:
    """Write leader documents of the seasons whose standings have changed; returns the seasons.

    ``words`` are the documents' ``title`` and ``tagline``.
    """
    due = _due(_progress(spark, store, "gold"), _progress(spark, store, "publish"))
    if not due.isEmpty():
        gold.publish_leaders(spark, f"{store}/gold", due, now=now, **words)
        _note(store, "publish", due)
    return due


def race_weekend_refresh(
    calendar: DataFrame, feed: DataFrame, store: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Run all stages; returns a row for each season that any of them has worked on.

    ``sessions_loaded`` counts the sessions of this run, which is none where it only
    went on with an earlier one.  A refused season has no laps, reports or leader.
    """
    spark = feed.sparkSession
    loaded = load(calendar, feed, store, as_of)
    cleaned, scored, published = clean(spark, store), score(spark, store), publish(spark, store, now=as_of)
    seasons = loaded.select(*SEASON_KEY)
    for stage in (cleaned, scored, published):
        seasons = seasons.unionByName(stage.select(*SEASON_KEY))
    return summary(spark, store, materialize(seasons.distinct()), loaded)


def summary(spark: SparkSession, store: str, seasons: DataFrame, loaded: DataFrame) -> DataFrame:
    """What the store holds of each of ``seasons``, and how many of its sessions are in ``loaded``."""
    fit = seasons.join(_progress(spark, store, "silver").where("refused"), SEASON_KEY, "left_anti")
    out = seasons.join(loaded.groupBy(*SEASON_KEY).agg(F.count(F.lit(1)).alias("sessions_loaded")), SEASON_KEY, "left")
    if not fit.isEmpty():
        laps = rows_in(silver.read_silver(spark, f"{store}/silver"), fit, SEASON_KEY)
        reports = rows_in(read_reports(spark, f"{store}/gold/reports"), fit, SEASON_KEY).select(*SESSION_KEY).distinct()
        leaders = rows_in(read_standings(spark, f"{store}/gold/driver_standings"), fit, SEASON_KEY).where("standing_rank = 1")
        for found in (
            laps.groupBy(*SEASON_KEY).agg(F.count(F.lit(1)).alias("silver_laps")),
            reports.groupBy(*SEASON_KEY).agg(F.count(F.lit(1)).alias("reports")),
            leaders.select(*SEASON_KEY, "Driver", "DriverNumber", "Team", "Points"),
        ):
            out = out.join(found, SEASON_KEY, "left")
    kinds = {"silver_laps": "long", "reports": "long", "Driver": "string", "DriverNumber": "long", "Team": "string", "Points": "long"}
    out = out.withColumns({c: F.lit(None).cast(kind) for c, kind in kinds.items() if c not in out.columns})
    counts = ["sessions_loaded", "silver_laps", "reports"]
    return out.fillna(0, counts).select(*SEASON_KEY, *counts, "Driver", "DriverNumber", "Team", "Points")


def season_calendar_progress(calendar: DataFrame, store: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rounds of each season that have been run, loaded and reported, from the stored tables."""
    spark, none = calendar.sparkSession, calendar.select(*SEASON_KEY, F.col("RoundNumber").alias("round_number")).limit(0)
    bronze, reports = read_bronze(spark, f"{store}/bronze"), read_or_none(spark, f"{store}/gold/reports")
    return season_progress(calendar, none if bronze is None else bronze, none if reports is None else reports, as_of)
