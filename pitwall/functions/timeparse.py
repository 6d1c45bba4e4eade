"""Dates and instants written as text in calendars and feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.text import strip_text

_UTC_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"


def parse_event_date(c: Column | str) -> Column:
    """Calendar day or time as a UTC instant, null when it cannot be read.

    Accepted forms, with white space around them ignored: ``YYYY-MM-DD``,
    ``YYYY-MM-DDTHH:MM:SS`` and ``YYYY-MM-DD HH:MM:SS+00:00``.  Impossible
    dates such as 30 February give null.  Each form is rewritten to one
    zoned pattern so the result does not depend on the session time zone.
    """
    s = strip_text(c)
    zoned = (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(s, F.lit(" 00:00:00+00:00")))
        .when(
            s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
            F.concat(F.regexp_replace(s, "T", " "), F.lit("+00:00")),
        )
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00$"), s)
    )
    return F.try_to_timestamp(zoned, F.lit(_UTC_PATTERN))


def parse_iso_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset, such as ``2026-03-09T00:54:50.733790+00:00``."""
    s = strip_text(c)
    return F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"))


def iso_utc_text(ts: Column) -> Column:
    """An instant as ISO-8601 UTC text ending in ``Z``."""
    return F.date_format(
        F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    )


def clock_literal(as_of: dt.datetime | str | None) -> Column:
    """A run clock as a timestamp column; ``None`` means the query start time."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    text = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def clock_text(as_of: dt.datetime | str | None) -> Column:
    """The run clock as ISO-8601 text with a ``+00:00`` offset."""
    ts = clock_literal(as_of)
    return F.date_format(
        F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"
    )
