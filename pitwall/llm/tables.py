"""Reading tables, keys of rows, and intermediate tables of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.session import scratch_path

#: Names of the key that ``with_row_key`` adds.
ROW_KEY = ["_key_a", "_key_b"]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def with_row_key(df: DataFrame, *columns: str) -> DataFrame:
    """Add a key of 96 bits made from the values of ``columns``.

    Ids may be null or repeated, so a row is known by its id and text together.
    Rows that agree in both share a key, and every result for one holds for all.
    """
    return df.withColumns({"_key_a": F.xxhash64(*columns), "_key_b": F.hash(*columns[::-1])})


def store(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write an intermediate table to the cluster's shared folder and read it back.

    What follows no longer depends on the executors that computed it, and reads
    only the columns it needs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"table-{uuid.uuid4().hex}")
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unsigned_crc32(text: Column) -> Column:
    return F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
