"""Leaving out rows before a join that has no partner for them.

A join on keys shuffles both sides whole.  Where few rows of a large side have a partner,
a Bloom filter over the partners' keys keeps the others where they are.  It has a fixed
size, so with very many keys it lets more rows through, and never one too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the filter: 2**26 bits are 8 MB.
BITS = 26
#: Size of the filter that is joined as a table: 2**24 bits in at most 2**18 rows.
JOINED_BITS = 24


def _places(key: Column) -> list[Column]:
    """Two bits of the filter for a key."""
    return [F.shiftrightunsigned(key, 64 - BITS), key.bitwiseAND((1 << BITS) - 1)]


def has_likely_partner(partners: DataFrame, columns: list[str]) -> Column:
    """A condition that holds for all rows whose ``columns`` occur in ``partners``, and few others."""
    key = F.xxhash64(*columns)
    place = partners.select(F.explode(F.array(*_places(key))).alias("place"))
    words = place.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    found = words.toPandas()  # at most 2**20 rows
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    shared = partners.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def is_set(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for pair in batches:
            hit = True
            for place in pair:
                at = place.to_numpy(np.int64)
                hit &= (shared.value[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            yield pd.Series(hit)

    return is_set(*_places(key))


def split_by_partner(rows: DataFrame, partners: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a partner with the same ``columns``, and those that surely have none.

    Built from Spark's own functions: the filter is a small table of words of 64 bits that
    all tasks get.
    """
    place = F.shiftrightunsigned(F.xxhash64(*columns), 64 - JOINED_BITS)
    words = partners.select(place.alias("_place")).groupBy(F.shiftright("_place", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_place & 63 as int))")).alias("_bits")
    )
    marked = rows.withColumn("_place", place).withColumn("_word", F.shiftright("_place", 6)).join(F.broadcast(words), "_word", "left")
    likely = F.coalesce(F.getbit("_bits", F.col("_place").bitwiseAND(63).cast("int")) == 1, F.lit(False))
    return tuple(marked.where(x).drop("_place", "_word", "_bits") for x in (likely, ~likely))
