"""Text normalisation for feed codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping feed text: ASCII spacing,
# the information separators U+001C..U+001F, NEL, no-break space and the
# Unicode space separators, line and paragraph separators.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r \x1C-\x1F\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain set, for Spark's character-set trim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null.

    Spark's one-argument ``trim`` only removes the space character; feed text
    is also padded with tabs, newlines and no-break spaces, so the full set of
    white-space characters is trimmed (a character-set trim, no regex).
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Strip and upper-case a code such as a driver, compound or session type."""
    return F.upper(strip_text(c))
