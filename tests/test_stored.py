"""Readers of stored tables, including files written outside Spark."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitwall.operators import clean as C
from pitwall.operators.common import MissingColumns, filter_laps, session_list, union_by_name
from pitwall.plans import silver
from pitwall.sources import stored
from tests.conftest import rows_of
from tests.fixtures import golden_feed


def test_report_files_in_one_file_per_session_layout(spark):
    root = Path(tempfile.mkdtemp(prefix="gold-files-"))
    # Made-up report rows written by pyarrow, as an older pipeline stored them.
    race = pa.table({"Driver": ["AAA", "BBB"], "DriverNumber": [1, 2], "Points": [25, 0],
                     "round_number": [1, 1], "session_type": ["R", None], "season": [2026, 2026]})
    sprint = pa.table({"Driver": ["AAA"], "DriverNumber": [1], "Points": [8],
                       "round_number": [1], "season": [2026]})
    folder = root / "season=2026" / "round=01"
    folder.mkdir(parents=True)
    pq.write_table(race, folder / "report.parquet")
    pq.write_table(sprint, folder / "sprint_report.parquet")
    (root / "season=2026" / "standings.parquet").write_bytes(b"")
    df = stored.read_report_files(spark, str(root))
    assert "round" not in df.columns
    got = sorted((r.Driver, r.session_type, r.Points) for r in df.collect())
    assert got == [("AAA", "R", 25), ("AAA", "S", 8), ("BBB", "R", 0)]


def test_silver_season_and_fallback(spark):
    out = tempfile.mkdtemp(prefix="silver-")
    silver.write_silver(golden_feed(spark), out)
    season = stored.read_silver_season(spark, out, "T1", 2026)
    assert season.count() == C.clean_laps(golden_feed(spark)).count()
    fallback = tempfile.mkdtemp(prefix="fallback-") + "/one.parquet"
    C.clean_laps(golden_feed(spark)).limit(3).write.parquet(fallback)
    assert stored.read_silver_season(spark, out, "T1", 1999, fallback).count() == 3
    with pytest.raises(FileNotFoundError):
        stored.read_silver_season(spark, out, "T1", 1999)


def test_missing_feed_column_is_an_error(spark):
    with pytest.raises(MissingColumns):
        C.clean_laps(golden_feed(spark).drop("TyreLife"))
    # Columns that cleaning only drops may be absent.
    assert C.clean_laps(golden_feed(spark).drop("DeletedReason", "source")).count() == 14


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k long, source string")
    b = spark.createDataFrame([(2,)], "k long")
    rows = sorted(tuple(r) for r in union_by_name(a, b).collect())
    assert rows == [(1, "x"), (2, None)]


def test_bronze_files_of_all_types_give_one_silver(spark):
    root = Path(tempfile.mkdtemp(prefix="bronze-files-"))
    laps = golden_feed(spark).toArrow()
    for rnd in (1, 2):
        own = laps.filter(pc.equal(laps["round_number"], rnd))
        if rnd == 2:  # whole numbers, a column without a type, times in nanoseconds, text in a dictionary
            for name in ("LapNumber", "Stint", "TyreLife"):
                own = own.set_column(own.column_names.index(name), name, own[name].cast(pa.int64()))
            own = own.set_column(own.column_names.index("DeletedReason"), "DeletedReason", pa.nulls(len(own)))
            own = own.set_column(own.column_names.index("LapTime"), "LapTime", own["LapTime"].cast(pa.duration("ns")))
            own = own.set_column(own.column_names.index("Team"), "Team", own["Team"].combine_chunks().dictionary_encode())
        else:
            own = own.drop_columns(["source"])
        folder = root / "season=2026" / f"round={rnd:02d}"
        folder.mkdir(parents=True)
        sprint = pc.equal(own["session_type"], "S")
        pq.write_table(own.filter(pc.invert(sprint)), folder / "laps.parquet")
        pq.write_table(own.filter(sprint), folder / "sprint_laps.parquet")
        (folder / "notes.parquet").write_bytes(b"not a table")
    want = C.clean_laps(golden_feed(spark)).withColumn("source", F.when(F.col("round_number") == 2, F.col("source")))
    got = silver.silver_from_bronze_files(spark, str(root))
    assert got.dtypes == want.dtypes and rows_of(got) == rows_of(want)
    with pytest.raises(FileNotFoundError):
        silver.silver_from_bronze_files(spark, tempfile.mkdtemp(prefix="no-bronze-"))


def test_quarantine_of_a_mended_season_is_empty(spark):
    out = tempfile.mkdtemp(prefix="lenient-")
    feed = golden_feed(spark)
    bad = feed.withColumn("Stint", F.when(F.col("row_order") != 3, F.col("Stint")))
    other = feed.withColumns({"season": F.lit(2025).cast("long"), "TyreLife": F.lit(None).cast("double")})
    silver.write_lenient_silver(bad.unionByName(other), f"{out}/silver", f"{out}/quarantine")
    assert silver.read_quarantine(spark, f"{out}/quarantine").groupBy("season").count().orderBy("season").collect() == [(2025, 14), (2026, 1)]
    silver.write_lenient_silver(feed, f"{out}/silver", f"{out}/quarantine")
    assert {r["season"] for r in silver.read_quarantine(spark, f"{out}/quarantine").collect()} == {2025}
    assert silver.read_silver(spark, f"{out}/silver").where("season = 2026").count() == 14


def test_laps_of_a_folder_are_chosen_by_session_and_driver(spark):
    root = tempfile.mkdtemp(prefix="tree-")
    laps = C.clean_laps(golden_feed(spark))
    laps.write.parquet(f"{root}/deep/season=1/laps")
    read = stored.read_parquet_tree(spark, root)
    assert read.columns == laps.columns and read.where("season = 2026").count() == 14
    assert filter_laps(read, round_number=1, session_type="S").count() == 4
    assert filter_laps(read, driver="AAA").count() == 3
    assert sorted(map(tuple, session_list(read).collect())) == [("T1", 2026, 1, "R"), ("T1", 2026, 1, "S"), ("T1", 2026, 2, "R")]
