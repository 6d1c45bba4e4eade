"""Official results against the lap-derived classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SESSION_KEY
from pitwall.functions.numbers import decimal_to_long, nan_to_null, truncate_to_long

RESULT_COPY_KEY = [*SESSION_KEY, "DriverNumber", "published_at"]


def latest_results(results: DataFrame) -> DataFrame:
    """The latest published version of each session, exact copies once.

    Adds ``car`` (the car number read as a number) and ``version_size``.
    Windows are per session, so each holds one session's classifications.
    """
    types = dict(results.dtypes)
    once = results.dropDuplicates(RESULT_COPY_KEY)
    w = Window.partitionBy(*SESSION_KEY)
    latest = once.withColumn("_latest", F.max("published_at").over(w)).where(
        F.col("published_at") == F.col("_latest")
    )
    return latest.withColumn(
        "car", decimal_to_long("DriverNumber", types["DriverNumber"])
    ).withColumn("version_size", F.count(F.lit(1)).over(w)).drop("_latest")


RESULT_VALUES = ["Abbreviation", "TeamName", "Position", "ClassifiedPosition", "Status"]


def results_history(results: DataFrame) -> DataFrame:
    """Every car's published results with the time each was valid.

    A session is published in versions, each a whole classification.  Versions that
    follow one another and say the same of a car become one row, valid from the first of
    them until the next version of the session.  A car that a version leaves out has no
    result while that version is valid.
    """
    rows = results.select(*SESSION_KEY, "DriverNumber", "published_at", *RESULT_VALUES).withColumn("Position", nan_to_null("Position"))
    published = Window.partitionBy(*SESSION_KEY).orderBy("published_at")
    versions = rows.select(*SESSION_KEY, "published_at").distinct().select(
        "*", F.row_number().over(published).alias("version"), F.lead("published_at").over(published).alias("replaced_at")
    )
    car = Window.partitionBy(*SESSION_KEY, "DriverNumber").orderBy("version")
    said = F.struct(*RESULT_VALUES)
    goes_on = (F.lag("version").over(car) == F.col("version") - 1) & F.lag(said).over(car).eqNullSafe(said)
    runs = rows.distinct().join(versions, [*SESSION_KEY, "published_at"]).withColumn("new", F.when(goes_on, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("new").over(car.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*SESSION_KEY, "DriverNumber", "run", *RESULT_VALUES).agg(
        F.min("published_at").alias("valid_from"), F.max_by("replaced_at", "version").alias("valid_to")
    ).select(*SESSION_KEY, "DriverNumber", "valid_from", "valid_to", *RESULT_VALUES)


def results_at(history: DataFrame, instant: F.Column) -> DataFrame:
    """The classifications that were valid at an instant, from :func:`results_history`."""
    return history.where((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))


def results_head(results: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` of each session's official classification."""
    latest = latest_results(results)
    w = Window.partitionBy(*SESSION_KEY).orderBy(F.asc_nulls_last("Position"), "car")
    ranked = latest.withColumn("result_rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("result_rank") <= n).select(
        *SESSION_KEY, "result_rank", "Abbreviation", "TeamName", "Position"
    )


def _numeric_place(report: DataFrame) -> F.Column:
    return F.when(F.col("Position").rlike("^[0-9]+$"), F.col("Position").cast("long"))


def positions_gained(report: DataFrame, results: DataFrame) -> DataFrame:
    """Places gained from the official grid to the lap-derived finish.

    A pit-lane start (grid 0) counts as the last slot of that version.
    """
    grid = latest_results(results).select(
        *SESSION_KEY, F.col("car").alias("DriverNumber"),
        F.when(F.col("GridPosition") == 0, F.col("version_size"))
        .otherwise(truncate_to_long("GridPosition")).cast("long").alias("grid"),
    ).where(F.col("DriverNumber").isNotNull())
    finish = report.select(
        *SESSION_KEY, "DriverNumber", "Team", _numeric_place(report).alias("finish")
    ).where(F.col("finish").isNotNull())
    joined = finish.join(grid, [*SESSION_KEY, "DriverNumber"])
    return joined.select(
        *SESSION_KEY, "DriverNumber", "Team", "grid", "finish",
        (F.col("grid") - F.col("finish")).cast("long").alias("gained"),
    )


def results_reconciliation(report: DataFrame, results: DataFrame) -> DataFrame:
    """Lap-derived against official places, one row per session and car."""
    official = latest_results(results).where(F.col("car").isNotNull()).groupBy(
        *SESSION_KEY, F.col("car").alias("DriverNumber")
    ).agg(F.min(truncate_to_long("Position")).alias("official_place"),
          F.lit(True).alias("_off"))
    derived = (
        report.where(F.col("DriverNumber").isNotNull())
        .groupBy(*SESSION_KEY, "DriverNumber")
        .agg(
            F.min_by(
                _numeric_place(report),
                F.struct((F.col("LapNumber") == 0), F.col("report_rank")),
            ).alias("derived_place"),
            F.lit(True).alias("_der"),
        )
    )
    both = official.join(derived, [*SESSION_KEY, "DriverNumber"], "full")
    outcome = (
        F.when(F.col("_der").isNull(), "only_official")
        .when(F.col("_off").isNull(), "only_laps")
        .when(F.col("official_place").eqNullSafe(F.col("derived_place")), "match")
        .otherwise("differs")
    )
    return both.select(
        *SESSION_KEY, "DriverNumber", "official_place", "derived_place",
        outcome.alias("outcome"),
    )


def teammate_head_to_head(report: DataFrame) -> DataFrame:
    """How often each driver finished ahead of a teammate.

    Pairs are formed only inside one team's classified cars in one session
    (an equi-join on session and team), so a group is a team's entry list.
    """
    placed = report.select(
        *SESSION_KEY, "Team", "DriverNumber", _numeric_place(report).alias("place")
    ).where(
        F.col("place").isNotNull() & F.col("Team").isNotNull()
        & F.col("DriverNumber").isNotNull()
    )
    a = placed.alias("a")
    b = placed.alias("b")
    pairs = a.join(
        b,
        [F.col(f"a.{c}") == F.col(f"b.{c}") for c in [*SESSION_KEY, "Team"]]
        + [F.col("a.DriverNumber") < F.col("b.DriverNumber")],
    )
    keyed = pairs.select(
        F.col("a.series").alias("series"), F.col("a.season").alias("season"),
        F.col("a.round_number").alias("round_number"),
        F.col("a.session_type").alias("session_type"),
        F.col("a.Team").alias("Team"),
        F.col("a.DriverNumber").alias("driver_a"), F.col("b.DriverNumber").alias("driver_b"),
        F.col("a.place").alias("pa"), F.col("b.place").alias("pb"),
    )
    return keyed.groupBy("series", "season", "Team", "driver_a", "driver_b").agg(
        F.countDistinct("round_number", "session_type").cast("long").alias("meetings"),
        F.count_if(F.col("pa") < F.col("pb")).cast("long").alias("a_ahead"),
        F.count_if(F.col("pa") > F.col("pb")).cast("long").alias("b_ahead"),
    )
