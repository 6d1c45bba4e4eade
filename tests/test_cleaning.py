"""Cleaning, validation, quarantine and incremental silver on odd rows.

Every row here is made up for the tests, including the deliberately broken
values (padded text, unreadable numbers, repeats).
"""

from __future__ import annotations

from pitwall.operators import clean as C
from pitwall.operators.upsert import merge_silver
from pitwall.operators.validate import validate_rows
from tests.fixtures import feed_frame, lap_row


def _odd_feed(spark):
    rows = [
        lap_row(1, Driver=" aaa\t", DriverNumber=" 44.0 ", TrackStatus=" 12 ", Compound=" soft"),
        lap_row(2, Driver="AAA", DriverNumber="44", LapNumber=1.0),
        lap_row(3, Driver=" aaa\t", DriverNumber="44", LapTime=1),
        lap_row(4, Driver="BBB", DriverNumber="x7", LapNumber=2.0, season=2025),
        lap_row(5, Driver="CCC", DriverNumber="3", LapNumber=float("nan"), session_type=None),
        lap_row(6, Driver="DDD", DriverNumber="4", TrackStatus="1", SpeedI1=float("nan"),
                Position=float("nan"), session_type="\ns "),
    ]
    return feed_frame(spark, rows)


def test_strict_clean_fails_whole_season(spark):
    silver = C.clean_laps(_odd_feed(spark))
    got = {r.row_order: r for r in silver.collect()}
    # Season 2025 holds an unreadable car number; 2026 holds a NaN lap number.
    assert got == {}
    failed = {(r.series, r.season) for r in C.failed_seasons(
        C.typed_laps(C.first_deliveries(_odd_feed(spark)))).collect()}
    assert failed == {("T1", 2025), ("T1", 2026)}


def test_lenient_clean_and_quarantine(spark):
    feed = _odd_feed(spark)
    silver = {r.row_order: r for r in C.clean_laps_lenient(feed).collect()}
    # Row 3 repeats row 1's raw driver and lap; rows 1 and 2 differ in raw text.
    assert set(silver) == {1, 2, 6}
    one = silver[1]
    assert (one.Driver, one.DriverNumber, one.TrackStatus, one.Compound) == ("AAA", 44, 12, "SOFT")
    assert one.is_green_flag is False
    six = silver[6]
    assert six.session_type == "S" and six.SpeedI1 is None and six.Position is None
    assert six.is_speed_complete is False and six.is_position_not_na is False
    quarantine = {r.row_order: r.bad_columns for r in C.quarantine_bad_laps(feed).collect()}
    assert quarantine == {4: ["DriverNumber"], 5: ["LapNumber"]}


def test_validation_rules(spark):
    rules = {(r.row_order, r.rule) for r in validate_rows(_odd_feed(spark)).collect()}
    assert rules == {(3, "repeat"), (4, "driver_number"), (5, "lap_number"), (5, "session_type")}


def test_merge_equals_rebuild_for_any_watermark(spark, roots):
    feed = spark.read.parquet(f"{roots['odd']}/lap_feed.parquet")
    full = C.clean_laps_lenient(feed)
    top = feed.agg({"row_order": "max"}).first()[0]
    for w in (-1, top // 3, top // 2, top):
        existing = C.clean_laps_lenient(feed.where(feed.row_order <= w))
        merged = merge_silver(existing, feed, w)
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
        again = merge_silver(merged, feed, w)
        assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0
