"""Streaming telemetry: re-sent sample removal and ten-second speed windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall import SESSION_KEY
from pitwall.functions.numbers import nan_to_null
from pitwall.operators.telemetry import CAR_KEY, SAMPLE_KEY
from pitwall.session import materialize
from pitwall.streaming.storage import overwrite_partitions, read_or_none, rows_in

WINDOW_KEY = [*CAR_KEY, "window_start"]


def stream_dedupe(
    samples: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Emit each sample the first time its key is seen, with no lateness limit.

    The seen keys live in the state store for the life of the query; use the
    RocksDB state store provider when that state outgrows executor memory.
    """
    once = samples.dropDuplicates(SAMPLE_KEY).withColumn("Speed", nan_to_null("Speed"))
    writer = (
        once.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def _window_aggregate(samples: DataFrame) -> DataFrame:
    agg = samples.groupBy(*CAR_KEY, F.window("Date", "10 seconds").alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.count("Speed").cast("long").alias("speed_samples"),
        F.avg("Speed").alias("mean_speed"),
        F.max("Speed").alias("max_speed"),
    )
    return agg.select(
        *CAR_KEY, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "samples", "speed_samples", "mean_speed", "max_speed",
    )


class TableUpserter:
    """``foreachBatch`` writer merging updated rows into a session-partitioned table.

    Each batch carries the full current value of every ``key`` it changed;
    the touched session partitions are rewritten with those rows replacing
    the stored ones, so replaying a batch gives the same table.
    """

    def __init__(self, path: str, key: list[str]):
        self.path, self.key = path, key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = batch.persist()
        try:
            if updated.isEmpty():
                return
            stored = read_or_none(spark, self.path)
            merged = updated
            if stored is not None:
                stored = stored.withColumn("season", F.col("season").cast("long")).withColumn(
                    "round_number", F.col("round_number").cast("long")
                ).select(*updated.columns)
                sessions = updated.select(*SESSION_KEY).distinct()
                old = rows_in(stored, sessions, SESSION_KEY)
                keys = updated.select(*[F.col(c).alias(f"_u_{c}") for c in self.key])
                cond = [F.col(c).eqNullSafe(F.col(f"_u_{c}")) for c in self.key]
                kept = old.join(keys, cond, "left_anti")
                # The merge reads the partitions it replaces: cut the lineage first.
                merged = materialize(kept.unionByName(updated))
            overwrite_partitions(merged, self.path, SESSION_KEY)
        finally:
            updated.unpersist()


def stream_windows(
    samples: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Ten-second windows kept open for the whole stream: no sample is late.

    Re-sent samples are removed first; the aggregate runs in update mode and
    each micro-batch's changed windows are merged into the output table.
    """
    once = samples.dropDuplicates(SAMPLE_KEY).withColumn("Speed", nan_to_null("Speed"))
    writer = (
        _window_aggregate(once).writeStream.outputMode("update")
        .foreachBatch(TableUpserter(out_path, WINDOW_KEY))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_windows_watermarked(
    samples: DataFrame, out_path: str, checkpoint: str, lateness: str = "30 seconds",
    available_now: bool = True,
) -> StreamingQuery:
    """Ten-second windows closed once the event-time watermark passes them.

    Samples later than ``lateness`` behind the newest seen ``Date`` are
    dropped; closed windows are appended once and never change.
    """
    # Event-time watermarks need a zoned timestamp; feed times are UTC wall clock.
    zoned = samples.withColumn("Date", F.col("Date").cast("timestamp"))
    once = (
        zoned.withWatermark("Date", lateness)
        .dropDuplicatesWithinWatermark(SAMPLE_KEY)
        .withColumn("Speed", nan_to_null("Speed"))
    )
    windows = _window_aggregate(once).withColumn(
        "window_start", F.col("window_start").cast("timestamp_ntz")
    ).withColumn("window_end", F.col("window_end").cast("timestamp_ntz"))
    writer = (
        windows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)
