"""Approximate summaries with bounded memory, and a seeded stratified sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SEASON_KEY, SESSION_KEY

QUANTILE_ACCURACY = 10000

#: Size of stored speed sketches.  Ranks are then off by about 0.25 in 100 at most, whatever is merged.
SKETCH_SIZE = 2000
SPEED_SUMMARY_SCHEMA = (
    "series string, season long, round_number long, session_type string, n long, max_speed double, speeds binary"
)


def lap_time_quantiles(laps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile lap time per session.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank
    error at most n / accuracy) and returns values that occur in the data.
    """
    timed = laps.where(F.col("LapTime").isNotNull())
    agg = timed.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("LapTime", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        *SESSION_KEY, "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q90"),
    )


def distinct_samples(telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct car samples per series and season (HyperLogLog++)."""
    key = F.struct("round_number", "session_type", "DriverNumber", "SessionTime")
    return telemetry.groupBy(*SEASON_KEY).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("distinct_estimate"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def speed_quantiles(samples: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile speed per car and season."""
    valid = samples.where(F.col("Speed").isNotNull())
    agg = valid.groupBy(*SEASON_KEY, "DriverNumber").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("Speed", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select(
        *SEASON_KEY, "DriverNumber", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def session_speeds(samples: DataFrame) -> DataFrame:
    """One small summary of all speeds per session, to be stored and merged later.

    ``speeds`` is a KLL sketch, whose size hardly grows with the samples.
    """
    return samples.where(F.col("Speed").isNotNull() & ~F.isnan("Speed")).groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max("Speed").alias("max_speed"),
        F.kll_sketch_agg_double("Speed", SKETCH_SIZE).alias("speeds"),
    )


def speed_ranges(summaries: DataFrame) -> DataFrame:
    """Typical and top speeds of each series over every range of its seasons.

    Sessions are merged by season.  Each first season is then joined with the later
    ones, and a running merge adds one season per row.
    """
    seasons = summaries.groupBy(*SEASON_KEY).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("n").alias("n"), F.max("max_speed").alias("max_speed"),
        F.kll_merge_agg_double("speeds", SKETCH_SIZE).alias("speeds"),
    )
    starts = seasons.select("series", F.col("season").alias("from_season"))
    added = seasons.withColumnRenamed("season", "to_season").join(starts, "series").where("from_season <= to_season")
    so_far = Window.partitionBy("series", "from_season").orderBy("to_season").rowsBetween(Window.unboundedPreceding, 0)
    merged = added.select(
        "series", "from_season", "to_season", F.sum("sessions").over(so_far).alias("sessions"), F.sum("n").over(so_far).alias("n"),
        F.max("max_speed").over(so_far).alias("max_speed"), F.kll_merge_agg_double("speeds", SKETCH_SIZE).over(so_far).alias("speeds"),
    )
    return merged.withColumns({
        "p50": F.kll_sketch_get_quantile_double("speeds", F.lit(0.5)), "p95": F.kll_sketch_get_quantile_double("speeds", F.lit(0.95)),
    }).drop("speeds")


def heavy_hitter_cars(telemetry: DataFrame, share: float = 0.05) -> DataFrame:
    """Cars holding at least ``share`` of a series' telemetry rows.

    Counting per (series, car) is a partial aggregate whose state is one
    counter per distinct car in each task, so memory is bounded by the number
    of cars, and the counts are exact (``est_rows`` equals the true count).
    """
    per_car = telemetry.groupBy("series", "DriverNumber").agg(
        F.count(F.lit(1)).cast("long").alias("est_rows")
    )
    w = Window.partitionBy("series")
    with_total = per_car.withColumn("_total", F.sum("est_rows").over(w))
    return with_total.where(F.col("est_rows") >= F.lit(share) * F.col("_total")).select(
        "series", "DriverNumber", "est_rows", (F.col("est_rows") / F.col("_total")).alias("share")
    )


def stratified_sample(laps: DataFrame, seed: int = 42, per_session: int = 5) -> DataFrame:
    """Up to ``per_session`` distinct laps from every session, fixed by ``seed``.

    Each lap gets a seeded 64-bit hash of its ``row_order``; the laps with
    the smallest hashes in a session form a uniform sample without
    replacement.  The top-k filter lets Spark cut each session before the
    shuffle.
    """
    keyed = laps.withColumn("_h", F.xxhash64(F.lit(seed), F.col("row_order")))
    w = Window.partitionBy(*SESSION_KEY).orderBy("_h", "row_order")
    return keyed.withColumn("_rn", F.row_number().over(w)).where(
        F.col("_rn") <= per_session
    ).select("row_order", *SESSION_KEY)
