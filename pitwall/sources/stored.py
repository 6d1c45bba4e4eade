"""Readers for tables this library stores: silver, gold reports, standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_parquet_tree(spark: SparkSession, path: str) -> DataFrame:
    """One Parquet file, or every Parquet file under a folder at any depth.

    Folder names are not turned into columns (no partition discovery).
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def _long_keys(df: DataFrame) -> DataFrame:
    """Keys as in other tables; Spark infers the types of partition columns from folder names."""
    kinds = {"series": "string", "season": "long", "round_number": "long"}
    return df.withColumns({c: F.col(c).cast(kind) for c, kind in kinds.items() if c in df.columns})


def read_silver_season(
    spark: SparkSession, silver_root: str, series: str, season: int,
    fallback_file: str | None = None,
) -> DataFrame:
    """One season of stored silver, pruned to its partition.

    If the season's partition does not exist and ``fallback_file`` is given,
    that single file is read instead; otherwise the missing season is an error.
    """
    try:
        df = _long_keys(spark.read.parquet(silver_root))
        season_rows = df.where((F.col("series") == series) & (F.col("season") == season))
        if not season_rows.isEmpty():
            return season_rows
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
    if fallback_file:
        return _long_keys(spark.read.parquet(fallback_file))
    raise FileNotFoundError(f"no silver for {series} {season} under {silver_root}")


def read_reports(spark: SparkSession, reports_root: str) -> DataFrame:
    """Stored session reports (race and sprint), as written by the gold job."""
    return _long_keys(spark.read.parquet(reports_root))


def read_report_files(spark: SparkSession, gold_root: str) -> DataFrame:
    """Reports stored one file per session as ``season=Y/round=NN/*report.parquet``.

    Standings files one level up would clash with partition discovery, so the
    files are selected by a glob under ``basePath``.  The folder's ``round``
    value duplicates the stored ``round_number`` and is dropped; a missing
    session type (older filler rows) is taken from the file name.
    """
    base = gold_root.rstrip("/")
    df = (
        spark.read.option("basePath", base)
        .parquet(f"{base}/season=*/round=*/*report.parquet")
        .withColumn("_file", F.col("_metadata.file_name"))
    )
    from_name = F.when(F.col("_file").startswith("sprint"), "S").otherwise("R")
    if "session_type" in df.columns:
        df = df.withColumn("session_type", F.coalesce("session_type", from_name))
    else:
        df = df.withColumn("session_type", from_name)
    return _long_keys(df.drop("round", "_file"))


def read_standings(spark: SparkSession, standings_root: str) -> DataFrame | None:
    """Stored driver standings, or ``None`` when there are none."""
    try:
        return _long_keys(spark.read.parquet(standings_root))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
