"""Silver jobs: cleaned laps under the strict, round-key and lenient policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators import clean as C
from pitwall.operators.validate import validate_rows
from pitwall.session import materialize
from pitwall.sources.bronze_layout import read_bronze_layout
from pitwall.sources.tables import read_lap_feed


def clean_laps(spark: SparkSession, root: str) -> DataFrame:
    """Strict silver: seasons with an unreadable required number are left out."""
    return C.clean_laps(read_lap_feed(spark, root))


def clean_laps_round_key(spark: SparkSession, root: str) -> DataFrame:
    """Strict silver with repeats removed on the key without session type."""
    return C.clean_laps(read_lap_feed(spark, root), round_key=True)


def clean_laps_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Silver for every season, with bad rows quarantined instead."""
    return C.clean_laps_lenient(read_lap_feed(spark, root))


def quarantine_bad_laps(spark: SparkSession, root: str) -> DataFrame:
    """Kept lap rows set aside because a required number is unreadable."""
    return C.quarantine_bad_laps(read_lap_feed(spark, root))


def validate_lap_feed(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed lap and rule it breaks."""
    return validate_rows(read_lap_feed(spark, root))


def failed_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Series and seasons that strict cleaning refuses."""
    return C.failed_seasons(C.typed_laps(C.first_deliveries(read_lap_feed(spark, root))))


def silver_from_bronze_files(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Strict silver from bronze stored one file per session, whatever types the files use."""
    return C.clean_laps(read_bronze_layout(spark, bronze_root))


def write_seasons(df: DataFrame, root: str) -> None:
    """Replace the series and seasons that ``df`` has rows of.

    Spark writes a season from one task, or from several if it is large.
    """
    (
        df.hint("rebalance", "series", "season")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("series", "season")
        .parquet(root)
    )


def write_silver(
    feed: DataFrame, silver_root: str, round_key: bool = False
) -> DataFrame:
    """Write strict silver partitioned by series and season.

    Only seasons that are rebuilt are replaced (dynamic partition overwrite);
    a failed season writes nothing and keeps whatever silver it had.  Returns
    the failed (series, season) pairs, which the caller reports.
    """
    typed = C.typed_laps(C.first_deliveries(feed, round_key=round_key))
    bad = materialize(C.failed_seasons(typed) if round_key else C.failed_seasons_of_feed(feed))
    good = typed.join(bad, ["series", "season"], "left_anti").select(*C.SILVER_COLUMNS)
    write_seasons(good, silver_root)
    return bad


def write_lenient_silver(feed: DataFrame, silver_root: str, quarantine_root: str) -> None:
    """Write lenient silver and the quarantine table, both by series and season.

    A season without bad rows gets a quarantine row that is null but for its season, so
    that rows of an earlier run don't stay; ``read_quarantine`` passes over it.
    """
    silver, quarantine = C.split_lenient(feed)
    write_seasons(silver, silver_root)
    seasons = feed.select("series", "season").distinct()
    write_seasons(seasons.join(quarantine, ["series", "season"], "left"), quarantine_root)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """Stored rows that lenient cleaning set aside."""
    return spark.read.parquet(quarantine_root).where(F.col("row_order").isNotNull())


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """Stored silver with its partition columns back in the silver order."""
    kinds = {"series": "string", "season": "long"}
    df = spark.read.parquet(silver_root)
    return df.select(*[F.col(c).cast(kinds[c]) if c in kinds else F.col(c) for c in C.SILVER_COLUMNS])


def upsert_silver(spark: SparkSession, root: str, watermark: int | None = None) -> DataFrame:
    """Silver after merging rows landed after ``watermark`` into earlier silver.

    Earlier silver is lenient silver over rows up to the watermark; by default
    the watermark is the median ``row_order``, a single number.
    """
    from pitwall.operators.upsert import merge_silver

    feed = read_lap_feed(spark, root)
    if watermark is None:
        watermark = int(feed.agg(F.percentile_approx("row_order", 0.5)).first()[0] or 0)
    existing = C.clean_laps_lenient(feed.where(F.col("row_order") <= watermark))
    return merge_silver(existing, feed, watermark)


def run_upsert_silver(
    spark: SparkSession, root: str, silver_root: str, state_root: str
) -> int:
    """Merge newly landed rows into stored silver and record the new watermark.

    Silver here is partitioned by session, so only touched sessions are
    replaced.  The watermark (greatest ``row_order`` merged) is written after
    silver; a stop in between repeats the merge, which is idempotent.
    Returns the new watermark.
    """
    from pitwall.operators.upsert import rows_of_sessions, touched_sessions
    from pitwall.streaming.storage import read_or_none

    feed = read_lap_feed(spark, root)
    state = read_or_none(spark, state_root)
    watermark = -1 if state is None else int(state.agg(F.max("watermark")).first()[0])
    new_rows = feed.where(F.col("row_order") > watermark)
    top = new_rows.agg(F.max("row_order")).first()[0]
    if top is None:
        return watermark
    rebuilt = C.clean_laps_lenient(rows_of_sessions(feed, touched_sessions(new_rows)))
    (
        rebuilt.repartition("series", "season", "round_number", "session_type")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("series", "season", "round_number", "session_type")
        .parquet(silver_root)
    )
    spark.range(1).select(F.lit(int(top)).cast("long").alias("watermark")).write.mode(
        "overwrite"
    ).parquet(state_root)
    return int(top)
