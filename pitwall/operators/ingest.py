"""Planning incremental loads from the landed feed into bronze.

A load plan is a small table with one row per chosen session.  It is built
from the calendar (rounds already run by the clock), the landed laps (which
sessions have rows) and bronze (which sessions are stored).  None of these
steps pairs a list with another: session types come from exploding a
two-element literal, stored sessions are removed with an anti join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SESSION_KEY
from pitwall.functions.text import clean_text
from pitwall.functions.timeparse import clock_literal, clock_text, parse_event_date

MANIFEST_COLUMNS = [
    "series", "season", "round_number", "session_type", "event_name", "rows_written",
    "status", "path", "ingested_at_utc",
]


def completed_schedule(calendar: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Calendar rounds already run by ``as_of`` (UTC), one row per round.

    Testing events, rounds without a number and dates that cannot be read
    drop out.  If rows of one round differ, the earliest date wins, then the
    least event name.
    """
    clock = clock_literal(as_of)
    cal = calendar.where(~F.col("is_testing") & F.col("RoundNumber").isNotNull()).withColumn(
        "event_date", parse_event_date("EventDate")
    ).where(F.col("event_date").isNotNull() & (F.col("event_date") <= clock))
    best = cal.groupBy("series", "season", F.col("RoundNumber").alias("round_number")).agg(
        F.min(
            F.struct(
                "event_date", "EventName",
                (F.col("EventFormat") == "sprint_qualifying").alias("sprint"),
            )
        ).alias("b")
    )
    return best.select(
        "series", "season", "round_number",
        F.col("b.EventName").alias("event_name"), F.col("b.event_date").alias("event_date"),
        F.col("b.sprint").alias("sprint"),
    )


def landed_sessions(feed: DataFrame) -> DataFrame:
    """Landed row counts per session, session type stripped and upper-cased."""
    return feed.groupBy(
        "series", "season", "round_number", clean_text("session_type").alias("session_type")
    ).agg(F.count(F.lit(1)).cast("long").alias("landed_rows"))


def stored_sessions(bronze: DataFrame | None) -> DataFrame | None:
    """Sessions with any row in bronze; ``None`` when there is no bronze yet."""
    if bronze is None:
        return None
    return bronze.select(*SESSION_KEY).distinct()


def _session_candidates(completed: DataFrame) -> DataFrame:
    return completed.withColumn("session_type", F.explode(F.array(F.lit("R"), F.lit("S"))))


def pending_rounds(
    calendar: DataFrame,
    feed: DataFrame,
    bronze: DataFrame | None = None,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Completed sessions with landed laps that bronze does not hold yet.

    ``pending_rank`` 1 is the newest round per series, season and type.
    """
    cands = _session_candidates(completed_schedule(calendar, as_of))
    plan = cands.join(landed_sessions(feed), SESSION_KEY)
    stored = stored_sessions(bronze)
    if stored is not None:
        plan = plan.join(stored, SESSION_KEY, "left_anti")
    w = Window.partitionBy("series", "season", "session_type").orderBy(F.desc("round_number"))
    return plan.select(
        *SESSION_KEY, "event_name", "landed_rows",
        F.row_number().over(w).cast("long").alias("pending_rank"),
    )


def bronze_path(season: F.Column, round_number: F.Column, session_type: F.Column) -> F.Column:
    """``season=YYYY/round=NN/laps.parquet``, or ``sprint_laps.parquet`` for sprints."""
    name = F.when(session_type == "S", F.lit("sprint_laps.parquet")).otherwise(
        F.lit("laps.parquet")
    )
    return F.format_string("season=%d/round=%02d/%s", season, round_number, name)


def load_plan(
    calendar: DataFrame,
    feed: DataFrame,
    bronze: DataFrame | None = None,
    as_of: dt.datetime | str | None = None,
    force: bool = False,
    skip_existing: bool = True,
    require_data: bool = True,
) -> DataFrame:
    """At most one session per series, season and type: the newest that qualifies.

    Under ``force`` only the newest completed round is a candidate, and nothing is
    planned if it has no rows.  Otherwise ``skip_existing``
    removes stored sessions and ``require_data`` sessions without rows.
    """
    cands = _session_candidates(completed_schedule(calendar, as_of)).join(
        landed_sessions(feed), SESSION_KEY, "left"
    ).withColumn("landed_rows", F.coalesce("landed_rows", F.lit(0)).cast("long"))
    w = Window.partitionBy("series", "season", "session_type").orderBy(F.desc("round_number"))
    if force:
        newest = cands.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
        return newest.where(F.col("landed_rows") > 0)
    stored = stored_sessions(bronze)
    if skip_existing and stored is not None:
        cands = cands.join(stored, SESSION_KEY, "left_anti")
    if require_data:
        cands = cands.where(F.col("landed_rows") > 0)
    return cands.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def manifest(plan: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One manifest row per planned session."""
    ok = F.col("landed_rows") > 0
    return plan.select(
        *SESSION_KEY, "event_name",
        F.col("landed_rows").alias("rows_written"),
        F.when(ok, F.lit("success")).otherwise(F.lit("failed: no data")).alias("status"),
        F.when(ok, bronze_path(F.col("season"), F.col("round_number"), F.col("session_type")))
        .alias("path"),
        clock_text(as_of).alias("ingested_at_utc"),
    )


def laps_to_load(feed: DataFrame, plan: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Landed rows of the planned sessions, stamped with their bronze lineage.

    ``session_type`` becomes the cleaned partition value and ``loaded_at_utc``
    records the run clock; every other column is kept as landed.
    """
    chosen = plan.where(F.col("landed_rows") > 0).select(*SESSION_KEY)
    rows = feed.withColumn("session_type", clean_text("session_type"))
    return rows.join(chosen, SESSION_KEY, "left_semi").withColumn(
        "loaded_at_utc", clock_text(as_of)
    )


def season_progress(calendar: DataFrame, bronze: DataFrame, reports: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """How far each season has come: rounds run by the clock, loaded to bronze, and reported."""
    key = ["series", "season", "round_number"]
    rounds = completed_schedule(calendar, as_of).select(*key)
    for name, table in (("loaded", bronze), ("reported", reports)):
        rounds = rounds.join(table.select(*key, F.lit(True).alias(name)).distinct(), key, "left")
    counted = rounds.groupBy("series", "season").agg(
        F.count(F.lit(1)).alias("rounds_run"), F.count("loaded").alias("rounds_loaded"), F.count("reported").alias("rounds_reported")
    )
    seasons = calendar.select("series", "season").distinct()
    return seasons.join(counted, ["series", "season"], "left").fillna(0)
