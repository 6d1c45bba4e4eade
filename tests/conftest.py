"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import pytest

from pitwall.session import build_session

TABLES = ["lap_feed", "race_calendar", "car_telemetry", "session_results"]


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="pitwall-ckpt-")
    session = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=ckpt)
    yield session


@pytest.fixture(scope="session")
def roots():
    """Folders of landed tables: the three scales and the odd-rows copy."""
    base = data_dir()
    return {name: str(base / name) for name in ("sf0.001", "sf0.01", "odd")}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duckdb_rows(sql: str, root: str, columns: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for t in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {t.stem} AS SELECT * FROM read_parquet('{t}')")
    con.execute("SET TimeZone = 'UTC'")
    cols = ", ".join(f'"{c}"' for c in columns)
    out = con.execute(f"SELECT {cols} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in out), key=repr)


def assert_matches_sql(df, sql: str, root: str) -> None:
    got = rows_of(df)
    want = duckdb_rows(sql, root, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
