"""Streaming jobs survive a stop and restart and end equal to their batch jobs."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pitwall.operators import clean as C
from pitwall.operators.report import round_report
from pitwall.operators.standings import driver_standings
from pitwall.operators import telemetry as T
from pitwall.operators.telemetry import clean_samples, speed_windows
from pitwall.streaming import lap_telemetry as SJ


def _split(table_path: Path, out: Path, parts: int, order: str | None) -> list[Path]:
    table = pq.read_table(table_path)
    if order:
        table = table.sort_by(order)
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        files.append((out / f"part-{i:03d}.parquet", chunk))
    return files


def _land(files, upto):
    for path, chunk in files[:upto]:
        if not path.exists():
            pq.write_table(chunk, path)
            time.sleep(0.05)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(params=["sf0.001", "odd"])
def lap_landing(roots, request):
    landing = Path(tempfile.mkdtemp(prefix="landing-"))
    files = _split(Path(roots[request.param]) / "lap_feed.parquet", landing, 4, "row_order")
    return landing, files


def test_a_bounded_state_forgets_and_gives_the_same_totals():
    draw = np.random.default_rng(5)
    for _ in range(40):  # invented laps of 100 that follow one another, the first of two deliveries counts
        laps, samples = np.zeros(20, SJ.LAP), np.zeros(3000, SJ.SAMPLE)
        laps["key"] = laps["number"] = laps["row"] = np.arange(20)
        laps["start"], laps["end"], laps["top"] = np.arange(20) * 100, np.arange(1, 21) * 100, -np.inf
        again = laps.copy()
        again["row"] += 100
        again["end"] += 7
        laps = np.concatenate([laps, again])
        samples["at"] = draw.integers(-50, 2100, 3000)
        samples["speed"] = samples["at"] % 300
        lateness = 150
        arrival = {name: np.argsort(rows[at] + draw.uniform(0, lateness / 2, len(rows)) + 40 * (name == "laps") * (rows[at] > 0), kind="stable")
                   for name, rows, at in (("laps", laps, "end"), ("samples", samples, "at"))}
        whole, bounded, final = SJ.CarLaps(), SJ.CarLaps(), {}
        cuts = np.sort(draw.uniform(0, 1, 12))
        for begin, end in zip([0, *cuts], [*cuts, 1], strict=True):
            parts = [rows[arrival[name][int(begin * len(rows)) : int(end * len(rows))]] for name, rows in (("laps", laps), ("samples", samples))]
            whole.add(*parts, None)
            bounded.add(*parts, lateness)
            final |= {r["number"]: r for r in bounded.totals(bounded.samples)}
            bounded.forget(lateness)
        want = {r["number"]: r for r in whole.totals(whole.samples)}
        assert {n: r["samples"] for n, r in final.items()} == {n: r["samples"] for n, r in want.items()}
        assert {n: (r["speed"], r["top"]) for n, r in final.items()} == {n: (r["speed"], r["top"]) for n, r in want.items()}
        assert len(bounded.samples) < 700 < len(whole.samples) and len(bounded.laps) < 8
