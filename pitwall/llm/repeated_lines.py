"""Keeping each line of a corpus only in the first document that has it.

Line hashes are dealt out by range and sorted by hash, document and place, so one
pass over a partition sees the first document of each line before all others.  A
very common line may fill several partitions; only the first line of a partition can
have begun in an earlier one, and a table of two rows per partition settles
those.  The result is a small bitmap for each document that loses lines, not text.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.llm.tables import ROW_KEY, read, store, with_row_key

_LINE = ["line_a", "line_b"]
_ORDER = [*_LINE, "no_id", "id", *ROW_KEY, "place"]


def _lines(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, place, digests = [], [], []
        for r, text in enumerate(batch.column("text")):
            raw = text.as_buffer()
            for p, line in enumerate(raw.to_pybytes().split(b"\n") if raw is not None else ()):
                # On bytes, strip() and lower() know white space and letters of ASCII only.
                key = line.strip().lower()
                if len(key) >= least_length and (len(key) >= 4 * least_length or len(key.decode()) >= least_length):
                    row.append(r)
                    place.append(p)
                    digests.append(hashlib.blake2b(key, digest_size=16).digest())
        hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        rows = batch.select(["no_id", "id", *ROW_KEY]).take(pa.array(row, pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), *rows.columns, pa.array(place, pa.int32())], names=_ORDER)


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From sorted rows, those of other documents than the first with their line.

    All rows of the partition's first line are returned as open.  Rows without a
    place name the first document of the partition's first and last line.
    """
    at = first = None  # the line being read, and its first document here
    opening = True  # still within the partition's first line
    ends: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        line = np.stack([batch.column(c).to_numpy() for c in _LINE], 1)
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]).any(axis=1)
        new[0] = at != tuple(line[0])
        run = np.cumsum(new) - 1  # -1: goes on from the last batch
        starts = np.flatnonzero(new)
        document = pa.table({c: batch.column(c) for c in ("no_id", "id")}).to_pandas()
        no_id, id_ = document["no_id"].to_numpy(), document["id"].to_numpy()
        first_no_id = np.append(no_id[starts], first[0] if first else False)[run]
        first_id = np.append(id_[starts], first[1] if first else id_[0])[run]
        is_open = (run == 0) & (at is None) | (run < 0) & opening
        later = is_open | (no_id != first_no_id) | (id_ != first_id)
        if at is None:
            ends.append(batch.slice(0, 1))
        opening = opening and (starts.size == 0 or (at is None and starts.size == 1))
        at, first = tuple(line[-1]), (first_no_id[-1], first_id[-1])
        if starts.size:
            last_start = batch.slice(int(starts[-1]), 1)
        yield _with_open(batch.filter(pa.array(later)), is_open[later])
    if at is not None:
        for end in (*ends, last_start):
            summary = end.set_column(end.schema.get_field_index("place"), "place", pa.nulls(1, pa.int32()))
            yield _with_open(summary, np.array([False]))


def _with_open(batch: pa.RecordBatch, is_open: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(is_open, pa.bool_())], names=[*batch.schema.names, "open"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for places in batch.column("places"):
            lost = places.values.to_numpy()
            keep = np.ones(int(lost.max()) // 8 * 8 + 8, np.uint8)  # whole bytes
            keep[lost] = 0
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ROW_KEY), pa.array(packed, pa.binary())], names=[*ROW_KEY, "keep"])


def line_bitmaps(docs: DataFrame, least_length: int = 10) -> DataFrame:
    """For each document that loses lines, its row key and ``keep``.

    ``docs`` has id, text and the row key.  ``keep`` is a bitmap, compressed with
    zlib: one bit per line, the first line in the highest bit, 1 for lines to
    keep; lines after its end are kept.
    """
    id_type = docs.schema["id"].dataType
    text_of_type = "" if id_type.simpleString() == "string" else 0
    # Documents without an id come last, so any other document is first before them.
    known = docs.select(F.isnull("id").alias("no_id"), F.coalesce("id", F.lit(text_of_type).cast(id_type)).alias("id"), *ROW_KEY, "text")
    fields = f"line_a long, line_b long, no_id boolean, id {id_type.simpleString()}, _key_a long, _key_b int, place int"
    lines = known.mapInArrow(partial(_lines, least_length=least_length), fields)
    later = store(lines.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).mapInArrow(_later, f"{fields}, open boolean"))
    first = later.where("place is null").groupBy(*_LINE).agg(F.min(F.struct("no_id", "id")).alias("first"))
    lost = later.where("place is not null and not open").unionByName(
        later.where("open").join(F.broadcast(first), _LINE)  # two rows for each partition at most
        .where(F.struct("no_id", "id") != F.col("first")).select(*later.columns)
    )
    return lost.groupBy(*ROW_KEY).agg(F.collect_set("place").alias("places")).mapInArrow(_bitmaps, "_key_a long, _key_b int, keep binary")


def _apply(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts, dropped = [], [], []
        for value, keep in zip(batch.column(text), batch.column("keep"), strict=True):
            raw = value.as_buffer()
            data = raw.to_pybytes() if raw is not None else None
            counts.append((data or b"").count(b"\n") + 1)
            lost = 0
            if keep.is_valid and data is not None:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))
                lines = data.split(b"\n")
                bits = np.append(bits, np.ones(max(0, len(lines) - len(bits)), np.uint8))[: len(lines)]
                data = b"\n".join(line for line, bit in zip(lines, bits.tolist(), strict=True) if bit)
                lost = int(len(lines) - bits.sum())
            kept.append(data)
            dropped.append(lost)
        out = batch.set_column(batch.schema.get_field_index(text), text, pa.array(kept, pa.binary()).cast(pa.string()))
        out = out.select([n for n in out.schema.names if n != "keep"])
        yield pa.RecordBatch.from_arrays([*out.columns, pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], names=[*out.schema.names, "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, least_length: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without lines that an earlier document has.

    Lines are split at line feeds and compared without white space at their ends and
    without regard to the case of A to Z.  A line of at least ``least_length``
    characters that occurs in documents with different ids stays only in the one
    with the least id, there as often as it occurs.  Adds n_lines (before) and
    n_dropped, which replace columns of those names.  A null text stays null and
    counts as one empty line; a null id counts as larger than all others, and
    rows with one id are one document.
    """
    docs = docs.drop("n_lines", "n_dropped", "keep", *ROW_KEY)
    keyed = with_row_key(docs, id_column, text_column)
    bitmaps = line_bitmaps(keyed.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *ROW_KEY), least_length)
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    joined = keyed.join(bitmaps, ROW_KEY, "left").select(*docs.columns, "keep")
    return joined.mapInArrow(partial(_apply, text=text_column), schema)


def first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what it keeps."""
    out = drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    return out.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
