"""Dealing documents out to weighted shards so that few move when shards are added.

Rendezvous hashing: every pair of a record key and a shard has a random number,
and the record goes to the shard with the best one.  A new shard takes the records
for which it is best and moves no other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitwall.llm.tables import read, unsigned_crc32

#: Rows that are numbered in one sorted group, on average.
ROWS_PER_GROUP = 50_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard for a key, from 0; shards receive rows in proportion to their weights.

    Depends on the key and the weights alone.  A null key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")

    def score(shard: int) -> Column:
        # Uniform in (0, 1) from 52 bits; -log(u) / weight is least for a shard in proportion to its weight.
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 12)
        return F.log((bits + F.lit(0.5)) / F.lit(2.0**52)) / F.lit(float(weights[shard]))

    if len(weights) == 1:
        return F.lit(0)
    return F.greatest(*(F.struct(score(s).alias("score"), F.lit(s).alias("shard")) for s in range(len(weights))))["shard"]


def numbered(rows: DataFrame, group: str, order: list[str], rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """Add ``slot``: numbers from 0 without gaps within each value of ``group``.

    A group may hold most of the table, so it is numbered in many parts by hash of the
    ``order`` columns; the parts' counts say where each begins.
    """
    total = rows.count()
    parts = max(1, -(-total // rows_per_group))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    counts = dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")
    begins = counts.select(group, "_part", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return dealt.withColumn("_within", within).join(begins, [group, "_part"]).withColumn(
        "slot", F.col("_before") + F.col("_within")
    ).drop("_part", "_within", "_before")


def assign_shards(docs: DataFrame, weights: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's shard, its slot there, and its shard if one more of weight 1 is added.

    Also returns size (UTF-8 bytes of the text, plus 8 for the id; a null text has
    none) and text_crc32.  Rows with one id share a shard.
    """
    text = F.encode(F.coalesce(text_column, F.lit("")), "UTF-8")
    rows = docs.select(
        id_column, (F.octet_length(text) + 8).cast("long").alias("size"), unsigned_crc32(F.col(text_column)).alias("text_crc32"),
        rendezvous_shard(F.col(id_column), weights).alias("shard"),
        rendezvous_shard(F.col(id_column), [*weights, 1.0]).alias("grown_shard"),
    )
    return numbered(rows, "shard", [id_column, "text_crc32"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 24 equal shards, by their ids."""
    out = assign_shards(read(spark, folder, "documents"), [1.0] * 24)
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard")
