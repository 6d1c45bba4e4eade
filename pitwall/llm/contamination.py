"""Finding benchmark items inside documents.

An item is short and a document may be long, so their similarity is tiny even when
the item is there in full; what counts is the share of the item that the document
contains.  Items are put into partitions by size.  For a partition's size there is
a number k of shingles such that a document with enough of an item has at least
one of the item's k smallest shingle hashes.  These MinHash sketches select
candidates without missing any, and exact shingle sets then decide.

Documents stay where they are: each task looks its shingles up in the sketches.
Items are sent to the tasks in blocks of a bounded size, so a benchmark of any size
can be searched for, with one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pitwall.llm.tables import read, store
from pitwall.llm.word_hashes import Words, row_slices, shingle_sets, shingles

#: Shingles of the items that tasks hold at a time, about 8 bytes each.
BLOCK_SHINGLES = 2_000_000


def sketch_size(size: int, percent: int) -> int:
    """How many of an item's smallest hashes to look up, by the largest size of its partition."""
    largest = (1 << size.bit_length()) - 1
    return min(size, largest - -(-percent * largest // 100) + 1)


class Items:
    """Shingle sets of some items, and their sketches for lookup."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        sketches = [s[: sketch_size(len(s), percent)] for s in sets]
        value = np.concatenate([np.zeros(0, np.uint64), *sketches])
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
        order = np.argsort(value, kind="stable")
        self.value, self.owner = value[order], owner[order]
        self.shift = np.uint64(64 - max(16, min(26, int(16 * len(value) + 1).bit_length())))
        self.seen = np.zeros(1 << (64 - int(self.shift)), bool)
        self.seen[self.value >> self.shift] = True

    def find(self, row: np.ndarray, value: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Row, item and number of common shingles, by row."""
        maybe = np.flatnonzero(self.seen[value >> self.shift])
        low = np.searchsorted(self.value, value[maybe], side="left")
        high = np.searchsorted(self.value, value[maybe], side="right")
        pairs = {(int(row[m]), int(o)) for m, a, b in zip(maybe, low, high, strict=True) if a < b for o in self.owner[a:b]}
        at, own = -1, value
        for r, item in sorted(pairs):
            if r != at:
                at, own = r, value[row == r]
            shared = int(np.isin(self.sets[item], own).sum())
            if 100 * shared >= self.percent * len(self.sets[item]):
                yield r, item, shared


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, value = shingle_sets(Words(batch.column("text"), fold_case=True), width)
        offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(value.view(np.int64)))], names=["item", "shingles"]
        )


def _search(batches: Iterator[pa.RecordBatch], width: int, text: str, output: str, block) -> Iterator[pa.RecordBatch]:
    items, names = block.value
    for batch in batches:
        for rows in row_slices(batch.column(text)):
            part = batch.slice(rows.start, rows.stop - rows.start)
            found = list(items.find(*shingles(Words(part.column(text), fold_case=True), width)))
            offsets = np.searchsorted([r for r, _, _ in found], np.arange(part.num_rows + 1)).astype(np.int32)
            inner = pa.StructArray.from_arrays(
                [names.take(pa.array([i for _, i, _ in found], pa.int64())), pa.array([n for _, _, n in found], pa.int64()),
                 pa.array([len(items.sets[i]) for _, i, _ in found], pa.int64())],
                names=["item", "n_shared", "n_shingles"],
            )
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(offsets), inner)], names=[*part.schema.names, output])


def with_contained_items(
    docs: DataFrame, items: DataFrame, item_column: str = "item_id", width: int = 5, percent: int = 80,
    text_column: str = "text", output: str = "contained_items", block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add to each document the items of which it contains at least ``percent`` in 100 shingles.

    The new column is an array of (item, n_shared, n_shingles), and replaces one of
    that name; all other columns stay.  Words are compared without regard to the case
    of A to Z.  Null and empty texts contain nothing and are contained in nothing.  An
    item of fewer than ``width`` words is found where it is the whole document.  Items
    that repeat are each reported.
    """
    spark = docs.sparkSession
    item = items.select(F.col(item_column).alias("item"), F.col("text").alias("text"))
    item_type = item.schema["item"].dataType
    sets = store(item.mapInArrow(partial(_sets, width=width), f"item {item_type.simpleString()}, shingles array<long>").where("size(shingles) > 0"))
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = -(-total // block_shingles)
    out = docs.drop(output).withColumn(output, F.lit(None).cast(_found(item_type)))
    for number in range(blocks):
        table = sets.where(F.pmod(F.xxhash64("item", "shingles"), F.lit(blocks)) == number).toArrow()
        hashes = [np.sort(np.asarray(x.values).view(np.uint64)) for x in table["shingles"].combine_chunks()]
        block = spark.sparkContext.broadcast((Items(hashes, percent), table["item"].combine_chunks()))
        schema = StructType([*out.schema.fields, StructField("_more", _found(item_type))])
        out = out.mapInArrow(partial(_search, width=width, text=text_column, output="_more", block=block), schema)
        out = out.withColumn(output, F.concat(F.coalesce(output, F.array().cast(_found(item_type))), "_more")).drop("_more")
    return out.withColumn(output, F.coalesce(output, F.array().cast(_found(item_type))))


def _found(item_type) -> ArrayType:
    return ArrayType(StructType([StructField("item", item_type), StructField("n_shared", LongType()), StructField("n_shingles", LongType())]))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each benchmark item that it contains."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = with_contained_items(docs, read(spark, folder, "benchmark")).select("doc_id", F.explode("contained_items").alias("x"))
    return found.select("doc_id", F.col("x.item").alias("item_id"), "x.n_shared", "x.n_shingles", (F.col("x.n_shared") / F.col("x.n_shingles")).alias("containment"))
