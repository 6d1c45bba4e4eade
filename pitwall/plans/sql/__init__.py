"""DuckDB statements that state independently what several jobs return.

They are used to test the Spark plans: each ``<name>.sql`` is run by DuckDB
over the landed tables registered as views under their own names.  A file may
include another as ``{{other}}`` (its text becomes a sub-query), optionally
with parameters ``{{other|key=value|...}}`` that fill ``{{key}}`` inside it.
``{{ws}}`` and ``{{dec}}`` stand for the white-space class and the decimal
number pattern that the Spark code uses.
"""

from __future__ import annotations

import re
from pathlib import Path

from pitwall.functions.numbers import DECIMAL_PATTERN
from pitwall.functions.text import WHITESPACE_CLASS

_HERE = Path(__file__).parent
_PLACEHOLDER = re.compile(r"\{\{([^{}]+)\}\}")
_GLOBALS = {"ws": WHITESPACE_CLASS, "dec": DECIMAL_PATTERN.strip("^$")}


def available() -> list[str]:
    """Names of the statements that can be loaded (shared fragments excluded)."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def load(name: str, params: dict[str, str] | None = None) -> str:
    """The full text of statement ``name`` with every include expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    values = {**_GLOBALS, **(params or {})}

    def expand(match: re.Match[str]) -> str:
        parts = match.group(1).split("|")
        head = parts[0].strip()
        if head in values and len(parts) == 1:
            return values[head]
        sub = dict(p.split("=", 1) for p in parts[1:])
        return load(head, sub).strip().rstrip(";")

    return _PLACEHOLDER.sub(expand, text).strip().rstrip(";")
