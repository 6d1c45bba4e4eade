"""Profiles of the landed feed: missing values, value counts, shape, repeats.

Each profile is one scan with one aggregate over all columns; results are
reshaped with ``inline``/``unpivot`` instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.text import clean_text

FLOAT_TYPES = ("double", "float")
PROFILED_SILVER_COLUMNS = [
    "Driver", "Compound", "FreshTyre", "Team", "season", "round_number", "event_name",
    "session_type",
]


def _missing(df: DataFrame, name: str) -> F.Column:
    c = F.col(f"`{name}`")
    dtype = dict(df.dtypes)[name]
    return c.isNull() | F.isnan(c) if dtype in FLOAT_TYPES else c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Missing-value count (null, or NaN in a floating column) per column."""
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        *[F.count_if(_missing(df, n)).cast("long").alias(f"_m{i}") for i, n in enumerate(names)],
    )
    entries = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"_m{i}").alias("null_count"),
                 F.col("_rows").alias("rows"))
        for i, n in enumerate(names)
    ])
    return agg.select(F.inline(entries))


def table_summary(df: DataFrame) -> DataFrame:
    """Row count, with position, type and non-missing count for each column."""
    names = df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    agg = df.agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        *[F.count_if(~_missing(df, n)).cast("long").alias(f"_n{i}") for i, n in enumerate(names)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(i + 1).cast("long").alias("position"), F.lit(n).alias("column_name"),
            F.lit(types[n]).alias("data_type"), F.col(f"_n{i}").alias("non_null"),
            F.col("_rows").alias("rows"),
        )
        for i, n in enumerate(names)
    ])
    return agg.select(F.inline(entries))


def value_counts(df: DataFrame, columns: Sequence[str] = PROFILED_SILVER_COLUMNS) -> DataFrame:
    """Rows per non-null value of each listed column, values as text."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], list(columns), "column_name", "value")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


def duplicate_count(feed: DataFrame) -> DataFrame:
    """Repeated lap rows under the round key and under the session-aware key.

    The session-aware groups are counted first; the round key is coarser, so
    its groups are counted from that already-reduced result.
    """
    by_session = feed.groupBy(
        "series", "season", "round_number", clean_text("session_type").alias("_st"),
        "Driver", "LapNumber",
    ).agg(F.count(F.lit(1)).alias("n"))
    by_round = by_session.groupBy("series", "season", "round_number", "Driver", "LapNumber").agg(
        F.sum("n").alias("n")
    )
    s = by_session.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"))
    r = by_round.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("groups"))
    return r.select(
        F.lit("round_key").alias("key_name"), (F.col("rows") - F.col("groups")).cast("long")
        .alias("duplicates")
    ).unionByName(
        s.select(
            F.lit("session_key").alias("key_name"),
            (F.col("rows") - F.col("groups")).cast("long").alias("duplicates"),
        )
    )


def null_rows(feed: DataFrame, column: str = "LapTime") -> DataFrame:
    """Feed rows whose ``column`` is missing, with their stored session key."""
    return feed.where(_missing(feed, column)).select(
        "row_order", "series", "season", "round_number", "session_type", "Driver", "LapNumber"
    )
