"""Finding values that occur more than once in the whole corpus.

A value may occur in a third of all documents.  So each task first settles the
repeats among its own rows: those are known to be repeated and go anywhere,
while one row for each distinct value goes to the partition of that value.  There,
sorted rows are read as a stream and compared with their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.word_hashes import mix


def route(value: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the value to send it to, and whether it is known to be repeated."""
    order = np.lexsort((check, value))
    v, c = value[order], check[order]
    same = (v[1:] == v[:-1]) & (c[1:] == c[:-1])
    known, later = np.zeros(len(v), bool), np.zeros(len(v), bool)
    later[1:] = same
    known[1:] = same
    known[:-1] |= same
    spread = np.flatnonzero(later)
    v = v.copy()
    v[spread] = mix(v[spread] + spread.astype(np.uint64), 7)
    out_value, out_known = np.empty_like(v), np.empty_like(known)
    out_value[order], out_known[order] = v, known
    return out_value, out_known


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.RecordBatch | None = None  # the last row, while its value has come once
    last, last_repeated = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        value, check = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        known = batch.column(2).to_numpy(zero_copy_only=False)
        same = (value[1:] == value[:-1]) & (check[1:] == check[:-1])
        hit = known.copy()
        hit[1:] |= same
        hit[:-1] |= same
        if last == (value[0], check[0]):
            hit[0] = True
            if held is not None and not last_repeated:
                yield held
        last = (value[-1], check[-1])
        last_repeated = bool(hit[-1])
        held = None if last_repeated else _payload(batch.slice(batch.num_rows - 1))
        yield _payload(batch.filter(pa.array(hit)))


def _payload(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.select(batch.schema.names[3:])


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Rows whose value and check occur more than once, or that are known to be repeated.

    ``rows`` has the columns value, check and known, then those to return.
    """
    value, check, _, *payload = rows.columns
    dealt = rows.repartition(value).sortWithinPartitions(value, check)
    return dealt.mapInArrow(_repeated, rows.select(*payload).schema)
