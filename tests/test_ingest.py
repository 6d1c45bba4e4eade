"""Load planning and incremental loads into bronze."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.operators import ingest as I
from pitwall.plans import ingest as job
from tests.fixtures import feed_frame, lap_row

AS_OF = dt.datetime(2026, 4, 20, tzinfo=dt.timezone.utc)


def _calendar(spark):
    rows = [
        ("T1", 2026, 1, "One GP", "X", "A", "2026-03-01", "conventional", False),
        ("T1", 2026, 2, "Two GP", "X", "B", " 2026-03-15T00:00:00 ", "conventional", False),
        ("T1", 2026, 3, "Three GP", "X", "C", "2026-03-29 00:00:00+00:00", "sprint_qualifying", False),
        ("T1", 2026, 3, "Three GP", "X", "C", "2026-03-29 00:00:00+00:00", "sprint_qualifying", False),
        ("T1", 2026, 4, "Four GP", "X", "D", "2026-04-12", "conventional", False),
        ("T1", 2026, 5, "Five GP", "X", "E", "2026-05-03", "conventional", False),
        ("T1", 2026, 6, "Six GP", "X", "F", "TBC", "conventional", False),
        ("T1", 2026, 7, "Seven GP", "X", "G", "2026-02-30", "conventional", False),
        ("T1", 2026, None, "Winter test", "X", "H", "2026-02-20", "testing", True),
    ]
    cols = "series string, season long, RoundNumber long, EventName string, Country string, " \
           "Location string, EventDate string, EventFormat string, is_testing boolean"
    return spark.createDataFrame(rows, cols)


def _feed(spark):
    rows = []
    ro = 0
    for rnd in (1, 2, 3):
        for lap in (1, 2):
            ro += 1
            rows.append(lap_row(ro, round_number=rnd, LapNumber=float(lap), session_type=" r "))
    return feed_frame(spark, rows)


def _bronze(spark):
    return spark.createDataFrame(
        [("T1", 2026, 3, "R")], "series string, season long, round_number long, session_type string"
    )


def test_completed_schedule_parses_and_filters(spark):
    done = I.completed_schedule(_calendar(spark), AS_OF).orderBy("round_number").collect()
    assert [r.round_number for r in done] == [1, 2, 3, 4]
    assert [r.sprint for r in done] == [False, False, True, False]
    assert done[1].event_date == dt.datetime(2026, 3, 15)


@pytest.mark.parametrize(
    "force,skip,require,expected",
    [
        (False, True, True, [2]),
        (False, True, False, [4]),
        (False, False, True, [3]),
        (False, False, False, [4]),
        (True, True, True, []),
        (True, False, True, []),
        (True, True, False, []),
    ],
)
def test_reload_policy(spark, force, skip, require, expected):
    plan = I.load_plan(_calendar(spark), _feed(spark), _bronze(spark), AS_OF, force, skip, require)
    man = I.manifest(plan, AS_OF).where("session_type = 'R'").collect()
    assert [r.round_number for r in man] == expected
    for r in man:
        if r.rows_written:
            assert r.status == "success" and r.path == f"season=2026/round={r.round_number:02d}/laps.parquet"
        else:
            assert r.status == "failed: no data" and r.path is None


def test_pending_rounds_rank_newest_first(spark):
    pend = I.pending_rounds(_calendar(spark), _feed(spark), _bronze(spark), AS_OF).orderBy(
        "pending_rank"
    ).collect()
    assert [(r.round_number, r.pending_rank, r.landed_rows) for r in pend] == [(2, 1, 2), (1, 2, 2)]


def _landing(spark, calendar, feed) -> str:
    root = tempfile.mkdtemp(prefix="landing-")
    calendar.write.parquet(f"{root}/race_calendar.parquet")
    feed.write.parquet(f"{root}/lap_feed.parquet")
    return root


def test_run_ingest_is_incremental_and_repeatable(spark):
    root = _landing(spark, _calendar(spark), _feed(spark))
    out = tempfile.mkdtemp(prefix="bronze-")
    bronze, manifest = f"{out}/bronze", f"{out}/manifest"
    first = job.run_ingest(spark, root, bronze, manifest, as_of=AS_OF)
    assert [r.round_number for r in first.collect()] == [3]
    second = job.run_ingest(spark, root, bronze, manifest, as_of=AS_OF)
    assert [r.round_number for r in second.collect()] == [2]
    stored = spark.read.parquet(bronze)
    assert sorted(r.round_number for r in stored.select("round_number").distinct().collect()) == [2, 3]
    assert stored.count() == 4
    assert set(r.session_type for r in stored.select("session_type").distinct().collect()) == {"R"}
    # The manifest keeps one file set per series, season and session type.
    assert spark.read.parquet(manifest).count() == 1


def test_run_ingest_fails_after_saving_manifest(spark):
    root = _landing(spark, _calendar(spark), _feed(spark))
    out = tempfile.mkdtemp(prefix="bronze-")
    with pytest.raises(job.IngestFailed):
        job.run_ingest(spark, root, f"{out}/bronze", f"{out}/manifest", as_of=AS_OF,
                       require_data=False)
    man = spark.read.parquet(f"{out}/manifest").collect()
    assert {(r.round_number, r.status) for r in man} == {(4, "failed: no data")}
    assert not Path(f"{out}/bronze").exists()


def test_backfill_loads_everything_once(spark):
    root = _landing(spark, _calendar(spark), _feed(spark))
    out = tempfile.mkdtemp(prefix="bronze-")
    man = job.run_ingest(spark, root, f"{out}/bronze", f"{out}/manifest", as_of=AS_OF, backfill=True)
    assert sorted(r.round_number for r in man.collect()) == [1, 2, 3]
    again = job.run_ingest(spark, root, f"{out}/bronze", f"{out}/manifest", as_of=AS_OF, backfill=True)
    assert again.count() == 0
    assert spark.read.parquet(f"{out}/bronze").count() == 6


def test_session_partitions_are_replaced_alone(spark):
    """A forced reload rewrites its session and leaves the others untouched."""
    root = _landing(spark, _calendar(spark), _feed(spark))
    out = tempfile.mkdtemp(prefix="bronze-")
    job.run_ingest(spark, root, f"{out}/bronze", f"{out}/manifest", as_of=AS_OF, backfill=True)
    before = spark.read.parquet(f"{out}/bronze").where("round_number <> 3").collect()
    extra = _feed(spark).unionByName(
        feed_frame(spark, [lap_row(99, round_number=3, LapNumber=3.0, session_type="R")])
    )
    root2 = _landing(spark, _calendar(spark), extra)
    # Round 4 is the newest completed round and has no laps; rounds are not
    # forced past it, so nothing is written for R.
    job.run_ingest(spark, root2, f"{out}/bronze", f"{out}/manifest", as_of=AS_OF, force=True,
                   require_data=False)
    assert spark.read.parquet(f"{out}/bronze").where("round_number <> 3").count() == len(before)
    job.run_ingest(spark, root2, f"{out}/bronze", f"{out}/manifest",
                   as_of=dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), force=True)
    after = spark.read.parquet(f"{out}/bronze")
    assert after.where("round_number = 3").count() == 3
    assert sorted(map(tuple, after.where("round_number <> 3").collect())) == sorted(map(tuple, before))
    assert after.where(F.col("loaded_at_utc").isNull()).count() == 0
