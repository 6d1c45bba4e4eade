"""Column expressions: text cleaning, number parsing, scoring, dates and paths.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from pitwall.functions.numbers import (
    DECIMAL_PATTERN,
    nan_to_null,
    parse_decimal,
    truncate_to_long,
)
from pitwall.functions.scoring import (
    RACE_POINTS,
    SPRINT_POINTS,
    assign_points,
    classify_position,
    normalize_session_type,
)
from pitwall.functions.text import WHITESPACE_CLASS, clean_text, strip_text
from pitwall.functions.timeparse import iso_utc_text, parse_event_date, parse_iso_instant

__all__ = [
    "DECIMAL_PATTERN",
    "RACE_POINTS",
    "SPRINT_POINTS",
    "WHITESPACE_CLASS",
    "assign_points",
    "classify_position",
    "clean_text",
    "iso_utc_text",
    "nan_to_null",
    "normalize_session_type",
    "parse_decimal",
    "parse_event_date",
    "parse_iso_instant",
    "strip_text",
    "truncate_to_long",
]
