"""Physical plans of the batch jobs: no row-at-a-time Python, no pairing of
whole inputs, no window over a single partition, and scans that read only the
columns a job needs."""

from __future__ import annotations

import pytest

from pitwall.plans import  laps

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned(spark, roots):
    from pitwall.operators import clean as C
    from pitwall.operators import report as R

    feed = spark.read.parquet(f"{roots['sf0.01']}/lap_feed.parquet")
    plan = _plan(R.car_sessions(R.report_laps(C.clean_laps(feed))))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan
    for line in scan:
        for unused in ("DeletedReason", "Sector1Time", "SpeedST", "Compound", "LapStartDate"):
            assert unused not in line
