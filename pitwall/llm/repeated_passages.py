"""Removing passages that occur more than once in a corpus.

Comparing a hash of every window of words would shuffle a row per word.  Here
windows are anchored at the places of a difference cover: a set D of residues
modulo a period p such that any two places can be moved on together by fewer
than p words onto places of D.  Two equal passages of n words thus share an
equal anchor of n - p + 1 words that starts at a place of D in both, and about a
quarter of all places need a hash.  Shared anchors are then extended: only
windows around them are hashed in full length and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.key_filter import has_likely_partner
from pitwall.llm.repeats import repeated_rows, route
from pitwall.llm.tables import ROW_KEY, read, store, with_row_key
from pitwall.llm.word_hashes import Words, mix, row_slices

#: Perfect difference sets: each non-zero residue is the difference of one pair.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_KEYS = "_key_a long, _key_b int"
_ROWS = f"value long, check int, known boolean, {_KEYS}, place int"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors at least two fifths of the window."""
    period = max(p for p in COVERS if 5 * (window - p + 1) >= 2 * window)
    return period, COVERS[period]


def _located(batch: pa.RecordBatch, row: np.ndarray, place: np.ndarray, value: np.ndarray, check: np.ndarray) -> pa.RecordBatch:
    value, known = route(value, check)
    keys = [batch.column(name).to_numpy(zero_copy_only=False)[row] for name in ROW_KEY]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (value.view(np.int64), check.view(np.int32), known, *keys, place.astype(np.int32))],
        names=["value", "check", "known", *ROW_KEY, "place"],
    )


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    period, cover = cover_for(window)
    in_cover = np.zeros(period, bool)
    in_cover[list(cover)] = True
    length = window - period + 1
    for batch in batches:
        for rows in row_slices(batch.column("text")):
            part = batch.slice(rows.start, rows.stop - rows.start)
            words = Words(part.column("text"))
            hashes = words.windows(length)
            row = np.repeat(np.arange(part.num_rows), words.counts)[: len(hashes)]
            place = np.arange(len(hashes)) - words.first[row]
            used = np.flatnonzero(words.whole_windows(length) & in_cover[place % period] & (words.counts[row] >= window))
            yield _located(part, row[used], place[used], hashes[used], np.zeros(len(used), np.uint32))


def _near_anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Full windows that hold a shared anchor."""
    reach = cover_for(window)[0] - 1
    for batch in batches:
        for rows in row_slices(batch.column("text")):
            part = batch.slice(rows.start, rows.stop - rows.start)
            words = Words(part.column("text"))
            hashes = words.windows(window)
            if not len(hashes):
                continue
            places = part.column("places")
            row_of = np.repeat(np.arange(part.num_rows), np.diff(places.offsets.to_numpy()))
            anchor = words.first[row_of] + places.flatten().to_numpy()
            marks = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(marks, np.maximum(anchor - reach, words.first[row_of]), 1)
            np.add.at(marks, anchor + 1, -1)
            used = np.flatnonzero((np.cumsum(marks)[: len(hashes)] > 0) & words.whole_windows(window))
            row = np.repeat(np.arange(part.num_rows), words.counts)[used]
            check = (mix(words.windows(window, seed=1)[used], 3) >> np.uint64(32)).astype(np.uint32)
            yield _located(part, row, used - words.first[row], hashes[used], check)


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, removed = [], [], []
        for text, places in zip(batch.column("text"), batch.column("places"), strict=True):
            raw = text.as_buffer()
            words = raw.to_pybytes().split() if raw is not None else []
            totals.append(len(words))
            if places.is_valid:
                marks = np.zeros(len(words) + 1, np.int64)
                starts = places.values.to_numpy()
                np.add.at(marks, starts, 1)
                np.add.at(marks, starts + window, -1)
                keep = np.cumsum(marks)[:-1] == 0
                words = list(compress(words, keep.tolist()))
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words) if raw is not None else None)
        yield pa.RecordBatch.from_arrays(
            [*(c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n not in ("text", "places")),
             pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            names=[*(n for n in batch.schema.names if n not in ("text", "places")), "text", "n_words", "n_removed"],
        )


def _places(rows: DataFrame) -> DataFrame:
    return repeated_rows(rows).groupBy(*ROW_KEY).agg(F.collect_set("place").alias("places"))


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Texts without the words that lie in a repeated window of words.

    A window is so many consecutive words of one text; it is repeated if its
    words also start anywhere else, in the same text or another.  All copies go,
    the first one too.  Returns id, text (words joined by one space), n_words
    and n_removed.  A null text stays null and has no words; texts shorter than
    the window lose nothing; rows with equal id and text are separate texts, so
    each repeats the other.  Other columns are not returned.
    """
    keyed = with_row_key(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "id", "text")
    texts = keyed.select(*ROW_KEY, "text")
    # Most texts share nothing; they stay where they are while the others move to their places.
    anchors = store(_places(texts.mapInArrow(partial(_anchors, window=window), _ROWS)))
    anchored = texts.where(has_likely_partner(anchors, ROW_KEY)).join(anchors, ROW_KEY)
    extended = store(_places(anchored.mapInArrow(partial(_near_anchors, window=window), _ROWS)))
    id_type = keyed.schema["id"].dataType.simpleString()
    met = has_likely_partner(extended, ROW_KEY)
    placed = keyed.where(met).join(extended, ROW_KEY, "left").select("id", "text", "places")
    alone = keyed.where(~met).select("id", "text", F.lit(None).cast("array<int>").alias("places"))
    out = placed.unionByName(alone).mapInArrow(
        partial(_without, window=window), f"id {id_type}, text string, n_words long, n_removed long"
    )
    return out.select(F.col("id").alias(id_column), F.col("text").alias(text_column), "n_words", "n_removed")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat."""
    out = remove_repeated_passages(read(spark, folder, "documents"), window=35)
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    return out.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))
