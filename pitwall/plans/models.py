"""Learned-model jobs over laps, results and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.models import learned
from pitwall.operators import results as R
from pitwall.operators import telemetry as T
from pitwall.operators.clean import clean_laps_lenient, race_laps
from pitwall.plans.gold import round_report
from pitwall.sources.tables import read_calendar, read_lap_feed, read_results, read_telemetry


def _race_laps(spark: SparkSession, root: str) -> DataFrame:
    return race_laps(clean_laps_lenient(read_lap_feed(spark, root)))


def lap_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Lap time predictions for the latest season, trained on earlier ones."""
    return learned.lap_time_model(_race_laps(spark, root))


def pit_stop_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Pit-this-lap probabilities for the latest season."""
    return learned.pit_stop_classifier(_race_laps(spark, root))


def finishing_position_model(spark: SparkSession, root: str) -> DataFrame:
    """Finishing place predictions from grid, form and past results."""
    latest = R.latest_results(read_results(spark, root))
    grid = latest.where(F.col("car").isNotNull()).select(
        "series", "season", "round_number", "session_type", F.col("car").alias("DriverNumber"),
        F.when(F.col("GridPosition") == 0, F.col("version_size"))
        .otherwise(F.col("GridPosition")).cast("long").alias("grid"),
    ).dropDuplicates(["series", "season", "round_number", "session_type", "DriverNumber"])
    return learned.finishing_position_model(round_report(spark, root), grid)


def telemetry_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Robust anomaly scores of car samples per car, circuit and gear."""
    circuits = read_calendar(spark, root).where(F.col("RoundNumber").isNotNull()).groupBy(
        "series", "season", F.col("RoundNumber").alias("round_number")
    ).agg(F.min("Location").alias("circuit"))
    samples = T.clean_samples(read_telemetry(spark, root), ["Speed", "RPM", "nGear"])
    return learned.telemetry_anomalies(samples, circuits)


def lap_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Driving-style clusters of laps with telemetry."""
    samples = T.samples_with_copies(
        read_telemetry(spark, root), ["Speed", "Throttle", "Brake", "DRS", "nGear"]
    )
    placed = T.place_samples(samples, T.lap_spans(read_lap_feed(spark, root)))
    summary = T.lap_telemetry_summary(placed)
    gears = placed.groupBy(*T.CAR_KEY, "LapNumber").agg(F.avg("nGear").alias("mean_gear"))
    return learned.lap_clusters(summary.join(gears, [*T.CAR_KEY, "LapNumber"]))
