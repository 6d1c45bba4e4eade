"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SESSION_KEY


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row of each key group in the given order.

    A ``row_number() == 1`` filter lets Spark add a partial group limit before
    the shuffle, so even a key that holds a large share of rows sends at most
    one row per input partition across the network.  Null keys form one group.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


class MissingColumns(ValueError):
    """Raised when an input lacks columns a job needs."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fail early when ``df`` lacks any of ``columns``.

    Spark's ``drop`` ignores unknown names, so a renamed feed column would
    otherwise go unnoticed until a later step.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumns(f"missing columns: {', '.join(missing)}")
    return df


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union all rows by column name; columns a frame lacks become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def filter_laps(
    df: DataFrame, round_number: int | None = None, session_type: str | None = None,
    driver: str | None = None,
) -> DataFrame:
    """Laps of one round, one session type and/or one driver code."""
    cond = F.lit(True)
    if round_number is not None:
        cond = cond & (F.col("round_number") == round_number)
    if session_type is not None:
        cond = cond & (F.col("session_type") == session_type)
    if driver is not None:
        cond = cond & (F.col("Driver") == driver)
    return df.where(cond)


def session_list(df: DataFrame) -> DataFrame:
    """Distinct sessions present in ``df``."""
    return df.select(*SESSION_KEY).distinct()
