"""Spark session and lineage helpers shared by jobs, tests and tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "pitwall",
) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time zone (feed timestamps are UTC wall clock), adaptive
    execution with partition coalescing and skew-join splitting, and no web UI.
    ``checkpoint_dir`` is only used when the cluster does not already name one
    in ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    A cluster must name one (executors on other machines read it back).  A
    local-mode session runs on one machine, so when it names none a fresh
    folder of its own is created and recorded in the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job state"
            )
        import tempfile

        configured = tempfile.mkdtemp(prefix="pitwall-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a plan reads a table that the same job is about to rewrite, and
    where a small aggregate feeds several branches of one plan (each branch
    would otherwise recompute everything upstream of it).  Unlike a cache, a
    reliable checkpoint survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """A table written to the shared scratch folder and read back.

    Cuts lineage like :func:`materialize`.  Spark also knows the size of the result, so
    a join broadcasts it if it is small, and doesn't shuffle the other side.
    """
    path = scratch_path(df.sparkSession, f"written-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for job-owned state."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), *parts])
