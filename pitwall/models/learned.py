"""Learned models with Spark ML: lap time, pit calls, finishing place,
telemetry anomalies and driving-style clusters.

Models that predict are trained on every season before a series' latest
season and scored on the latest one, so no future lap leaks into training.
Training runs on Spark ML's distributed optimisers; feature tables are built
with DataFrame operations only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SEASON_KEY, SESSION_KEY
from pitwall.session import materialize


def split_latest(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of earlier seasons (training) and of each series' latest season."""
    latest = df.groupBy("series").agg(F.max("season").alias("_latest"))
    tagged = df.join(latest, "series")
    return (
        tagged.where(F.col("season") < F.col("_latest")).drop("_latest"),
        tagged.where(F.col("season") == F.col("_latest")).drop("_latest"),
    )


def _track_flags(df: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("TrackStatus").cast("string"), F.lit(""))
    return df.select(
        "*",
        text.contains("4").cast("double").alias("f_sc"),
        (text.contains("6") | text.contains("7")).cast("double").alias("f_vsc"),
        text.contains("2").cast("double").alias("f_yellow"),
        F.col("is_green_flag").cast("double").alias("f_green"),
    )


def _categorical(col: str) -> list:
    return [
        StringIndexer(inputCol=col, outputCol=f"{col}_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol=f"{col}_idx", outputCol=f"{col}_vec", handleInvalid="keep"),
    ]


def lap_time_model(laps: DataFrame) -> DataFrame:
    """Predicted lap time of each timed lap of the latest season.

    Features: tyre age, compound, lap number, track state flags, pit flags
    and the event (circuit).  Least-squares linear regression.
    """
    timed = _track_flags(laps.where(
        F.col("LapTime").isNotNull() & F.col("TyreLife").isNotNull()
        & F.col("Compound").isNotNull() & F.col("LapNumber").isNotNull()
    )).withColumn("label", F.col("LapTime") / F.lit(1e6)).select(
        "row_order", *SESSION_KEY, "event_name", "DriverNumber", "LapNumber", "Compound",
        F.col("TyreLife").cast("double").alias("tyre_life"),
        F.col("LapNumber").cast("double").alias("lap_number"),
        F.col("PitInTime").isNotNull().cast("double").alias("f_in"),
        F.col("PitOutTime").isNotNull().cast("double").alias("f_out"),
        "f_sc", "f_vsc", "f_yellow", "f_green", "label",
    )
    # Fitting makes several passes (indexers, encoder, optimiser, scoring):
    # checkpoint the lap-level feature table once instead of recomputing it.
    train, score = split_latest(materialize(timed))
    stages = _categorical("Compound") + _categorical("event_name") + [
        VectorAssembler(
            inputCols=["tyre_life", "lap_number", "f_in", "f_out", "f_sc", "f_vsc",
                       "f_yellow", "f_green", "Compound_vec", "event_name_vec"],
            outputCol="features",
        ),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]
    out_cols = ["row_order", *SESSION_KEY, "DriverNumber", "LapNumber", "actual_ms",
                "predicted_ms", "residual_ms"]
    if train.isEmpty():
        return score.select(
            "row_order", *SESSION_KEY, "DriverNumber", "LapNumber",
            F.col("label").alias("actual_ms"), F.lit(None).cast("double").alias("predicted_ms"),
            F.lit(None).cast("double").alias("residual_ms"),
        ).select(*out_cols)
    model = Pipeline(stages=stages).fit(train)
    pred = model.transform(score)
    return pred.select(
        "row_order", *SESSION_KEY, "DriverNumber", "LapNumber",
        F.col("label").alias("actual_ms"), F.col("prediction").alias("predicted_ms"),
        (F.col("label") - F.col("prediction")).alias("residual_ms"),
    )


def pit_stop_classifier(laps: DataFrame) -> DataFrame:
    """Probability that a car pits at the end of each lap of the latest season.

    Label: ``PitInTime`` set.  Features: tyre age, stint, lap number,
    compound and track state.  Logistic regression.
    """
    rows = _track_flags(laps.where(
        F.col("TyreLife").isNotNull() & F.col("Stint").isNotNull()
        & F.col("LapNumber").isNotNull() & F.col("Compound").isNotNull()
    )).select(
        "row_order", *SESSION_KEY, "DriverNumber", "LapNumber", "Compound",
        F.col("TyreLife").cast("double").alias("tyre_life"),
        F.col("Stint").cast("double").alias("stint"),
        F.col("LapNumber").cast("double").alias("lap_number"),
        "f_sc", "f_vsc", "f_yellow",
        F.col("PitInTime").isNotNull().cast("double").alias("label"),
    )
    train, score = split_latest(materialize(rows))
    out_cols = ["row_order", *SESSION_KEY, "DriverNumber", "LapNumber", "pit_probability",
                "pitted"]
    if train.isEmpty() or train.select("label").distinct().count() < 2:
        return score.select(
            "row_order", *SESSION_KEY, "DriverNumber", "LapNumber",
            F.lit(None).cast("double").alias("pit_probability"),
            F.col("label").cast("boolean").alias("pitted"),
        ).select(*out_cols)
    stages = _categorical("Compound") + [
        VectorAssembler(
            inputCols=["tyre_life", "stint", "lap_number", "f_sc", "f_vsc", "f_yellow",
                       "Compound_vec"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]
    pred = Pipeline(stages=stages).fit(train).transform(score)
    return pred.select(
        "row_order", *SESSION_KEY, "DriverNumber", "LapNumber",
        vector_to_array("probability")[1].alias("pit_probability"),
        F.col("label").cast("boolean").alias("pitted"),
    )


def finishing_position_model(report: DataFrame, grid: DataFrame) -> DataFrame:
    """Predicted finishing place from grid slot, season form and past results.

    ``grid`` has the session key, ``DriverNumber`` and ``grid``.  Season form
    is the car's mean place over earlier sessions of the season (a running
    window, so nothing after the session is used); the previous session's
    place is the last result.  Trained on the classified cars of earlier seasons;
    every car on the grid is scored, and ``finish`` is null without a place.
    """
    placed = report.where(F.col("Position").rlike("^[0-9]+$")).select(
        *SESSION_KEY, "DriverNumber", F.col("Position").cast("double").alias("label")
    )
    order = Window.partitionBy(*SEASON_KEY, "DriverNumber").orderBy("round_number", "session_type")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # A car without a slot starts behind the others.
    slot = F.coalesce("grid", F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEY)))
    feats = grid.withColumn("grid", slot).join(placed, [*SESSION_KEY, "DriverNumber"], "left").select(
        "*",
        F.avg("label").over(before).alias("form"),
        F.last("label", ignorenulls=True).over(before).alias("last_place"),
        F.count("label").over(before).cast("double").alias("starts"),
    ).select(
        *SESSION_KEY, "DriverNumber", "label", F.col("grid").cast("double").alias("grid"),
        F.coalesce("form", F.col("grid").cast("double")).alias("form"),
        F.coalesce("last_place", F.col("grid").cast("double")).alias("last_place"),
        "starts", (F.col("session_type") == "S").cast("double").alias("is_sprint"),
    )
    train, score = split_latest(materialize(feats))
    train = train.where(F.col("label").isNotNull())
    cols = ["grid", "form", "last_place", "starts", "is_sprint"]
    out = [*SESSION_KEY, "DriverNumber", "grid", "predicted_place", "finish"]
    if train.isEmpty():
        return score.select(
            *SESSION_KEY, "DriverNumber", F.col("grid").cast("long").alias("grid"),
            F.lit(None).cast("double").alias("predicted_place"),
            F.col("label").cast("long").alias("finish"),
        ).select(*out)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
    ]).fit(train)
    return model.transform(score).select(
        *SESSION_KEY, "DriverNumber", F.col("grid").cast("long").alias("grid"),
        F.col("prediction").alias("predicted_place"), F.col("label").cast("long").alias("finish"),
    )


def telemetry_anomalies(
    samples: DataFrame, circuits: DataFrame, threshold: float = 6.0, least_speed: float = 1.0, least_rpm: float = 50.0
) -> DataFrame:
    """Robust anomaly score of each sample within its car, circuit and gear.

    Medians and median absolute deviations of speed and engine speed come
    from ``percentile_approx`` per group; the score is the larger robust
    z value.  Deviations count as ``least_speed`` km/h and ``least_rpm`` at least, so that a
    wild value stands out from a steady sensor.  ``circuits`` maps (series, season, round_number) to a
    ``circuit`` name.
    """
    df = samples.join(circuits, ["series", "season", "round_number"], "left").withColumn(
        "circuit", F.coalesce("circuit", F.lit("unknown"))
    )
    group = ["series", "DriverNumber", "circuit", "nGear"]
    med = df.groupBy(*group).agg(
        F.percentile_approx("Speed", 0.5).alias("_ms"),
        F.percentile_approx("RPM", 0.5).alias("_mr"),
    )
    dev = df.join(med, group).withColumn("_ds", F.abs(F.col("Speed") - F.col("_ms"))).withColumn(
        "_dr", F.abs(F.col("RPM") - F.col("_mr"))
    )
    mad = dev.groupBy(*group).agg(
        F.percentile_approx("_ds", 0.5).alias("_as"),
        F.percentile_approx("_dr", 0.5).alias("_ar"),
    )
    scored = dev.join(mad, group).select(
        *SESSION_KEY, "DriverNumber", "SessionTime", "circuit", "nGear", "Speed", "RPM",
        F.greatest(
            F.col("_ds") / (F.greatest("_as", F.lit(least_speed)) * 1.4826),
            F.col("_dr") / (F.greatest("_ar", F.lit(least_rpm)) * 1.4826),
        ).alias("anomaly_score"),
    )
    return scored.withColumn(
        "is_anomaly", F.coalesce(F.col("anomaly_score") > threshold, F.lit(False))
    )


def lap_clusters(lap_features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Driving-style clusters of laps from their telemetry profile (k-means).

    ``lap_features`` has one row per lap with numeric profile columns.
    Features are standardised before clustering.
    """
    cols = ["mean_speed", "max_speed", "full_throttle_share", "brake_share", "drs_open_share",
            "mean_gear"]
    clean = materialize(lap_features.na.drop(subset=cols))
    if clean.isEmpty():
        return clean.select(*SESSION_KEY, "DriverNumber", "LapNumber",
                            F.lit(None).cast("int").alias("cluster"), *cols)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(clean)
    return model.transform(clean).select(
        *SESSION_KEY, "DriverNumber", "LapNumber", "cluster", *cols
    )
