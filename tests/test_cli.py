"""The command line lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from pitwall import cli


def test_run_writes_result(spark, roots):
    out = tempfile.mkdtemp(prefix="cli-") + "/standings"
    assert cli.main(["run", "driver_standings", roots["sf0.001"], out]) == 0
    assert spark.read.parquet(out).count() > 0
