"""Column expressions on small made-up values."""

from __future__ import annotations

import datetime as dt

import regex
from pyspark.sql import functions as F

from pitwall.functions import (
    assign_points,
    classify_position,
    clean_text,
    normalize_session_type,
    parse_decimal,
    parse_event_date,
    strip_text,
    truncate_to_long,
)
from pitwall.functions.text import WHITESPACE_CHARS, WHITESPACE_CLASS


def test_whitespace_set_equals_class():
    # Java and RE2 write code points as \x{HHHH}; Python's engine wants \uHHHH.
    python_class = regex.sub(r"\\x\{([0-9A-Fa-f]{4})\}", r"\\u\1", WHITESPACE_CLASS)
    pattern = regex.compile(python_class)
    in_class = {chr(c) for c in range(0x3100) if pattern.fullmatch(chr(c))}
    assert in_class == set(WHITESPACE_CHARS)
    # Python's own notion of white space, which cleaning follows.
    assert in_class == {chr(c) for c in range(0x3100) if chr(c).isspace()}


def test_text_cleaning(spark):
    rows = [(" aaa\t",), (" bbb\n",), (None,), ("c c",), ("　 S  ",)]
    df = spark.createDataFrame(rows, "t string")
    got = [tuple(r) for r in df.select(strip_text("t"), clean_text("t")).collect()]
    assert got == [("aaa", "AAA"), ("bbb", "BBB"), (None, None), ("c c", "C C"), ("S", "S")]


def test_decimal_parsing(spark):
    rows = [(" 44.0 ",), ("7",), ("\t1\t",), ("1e3",), ("x7",), ("NaN",), (None,), ("-2.9",), (".5",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(truncate_to_long(parse_decimal("t"))).collect()]
    assert got == [44, 7, 1, None, None, None, None, -2, 0]


def test_event_dates(spark):
    rows = [("2026-03-08",), (" 2026-03-08T14:00:00 ",), ("2026-03-08 14:00:00+00:00",), ("TBC",),
            ("2026-02-30",), ("2O25-13-01",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_event_date("t")).collect()]
    assert got[:3] == [dt.datetime(2026, 3, 8), dt.datetime(2026, 3, 8, 14), dt.datetime(2026, 3, 8, 14)]
    assert got[3:] == [None, None, None, None]


def test_points_and_labels(spark):
    rows = [(1, "R", 100), (10, "R", None), (11, "R", None), (1, "S", None), (8, "S", None),
            (9, "S", None), (None, "R", 5), (None, "S", None)]
    df = spark.createDataFrame(rows, "place long, t string, pb long")
    got = [tuple(r) for r in df.select(
        assign_points(F.col("place"), F.col("t")), classify_position(F.col("place"), F.col("pb"))
    ).collect()]
    assert got == [(25, "1"), (1, "10"), (0, "11"), (8, "1"), (1, "8"), (0, "9"), (0, "DNF"),
                   (0, "DNS")]
    types = spark.createDataFrame([("R",), ("S",), (None,), ("Q",)], "t string")
    assert [r[0] for r in types.select(normalize_session_type("t")).collect()] == ["R", "S", "R", "R"]
