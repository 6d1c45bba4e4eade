"""Parsing numbers that arrive as padded text or as doubles with NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import strip_text

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_decimal(c: Column | str) -> Column:
    """Text holding a decimal number (white space around it allowed) as double.

    Anything else, including null, gives null.
    """
    s = strip_text(_col(c).cast("string"))
    # try_cast gives null for text that is not a number; the pattern then
    # rules out forms such as exponents, infinities and NaN that it accepts.
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def truncate_to_long(c: Column | str) -> Column:
    """A double truncated toward zero to long; null, NaN and values too large for long give null."""
    c = _col(c)
    return F.when(c.isNotNull() & ~F.isnan(c), c.try_cast("long"))


def decimal_to_long(c: Column | str, source_type: str) -> Column:
    """Read a required number column as long, whatever its stored type.

    ``source_type`` is the Spark simple type name of the stored column.
    """
    if source_type == "string":
        return truncate_to_long(parse_decimal(c))
    if source_type in ("double", "float"):
        return truncate_to_long(c)
    return _col(c).cast("long")
