"""The run after a race weekend: what it rebuilds, and how it goes on after a stop."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall import cli
from pitwall.plans import gold, refresh
from tests.conftest import rows_of
from tests.fixtures import golden_feed

AS_OF = "2026-06-01T00:00:00Z"
CALENDAR = (
    "series string, season long, RoundNumber long, EventName string, Country string, Location string, EventDate string, "
    "EventFormat string, is_testing boolean"
)


def landed(spark):
    """Two seasons with the same invented laps, one season with an unreadable stint, and their calendar."""
    laps = golden_feed(spark)
    feed = laps
    for season in (2025, 2024):
        more = laps.withColumns({"season": F.lit(season).cast("long"), "row_order": F.col("row_order") + 100 * (2026 - season)})
        feed = feed.unionByName(more.withColumn("Stint", F.when(F.lit(season != 2024) | (F.col("row_order") != 203), F.col("Stint"))))
    rounds = [("T1", s, r, f"GP {r}", "X", "Y", f"{s}-0{r + 2}-01", "sprint_qualifying", False) for s in (2024, 2025, 2026) for r in (1, 2)]
    return spark.createDataFrame(rounds, CALENDAR), feed


def stored(spark, store):
    return {
        name: rows_of(spark.read.parquet(f"{store}/{name}").drop("loaded_at_utc"))
        for name in ("bronze", "silver", "gold/reports", "gold/driver_standings", "gold/team_standings")
    } | {"leader": rows_of(spark.read.text(f"{store}/gold/leader"))}


@pytest.fixture(scope="module")
def whole(spark):
    """The result and tables of one run from an empty store."""
    store = tempfile.mkdtemp(prefix="refresh-")
    return rows_of(refresh.race_weekend_refresh(*landed(spark), store, AS_OF)), store


def test_a_run_from_nothing(spark, whole):
    leader = gold.S.driver_standings(gold.report_from_feed(golden_feed(spark))).where("standing_rank = 1").first()
    top = (leader.Driver, leader.DriverNumber, leader.Team, leader.Points)
    assert whole[0] == [("T1", 2024, 3, 0, 0, None, None, None, None), *(("T1", s, 3, 14, 3, *top) for s in (2025, 2026))]


def test_a_new_round_rebuilds_its_season_alone(spark, whole):
    calendar, feed = landed(spark)
    store = tempfile.mkdtemp(prefix="refresh-")
    refresh.race_weekend_refresh(calendar.where("season != 2026 or RoundNumber < 2"), feed, store, AS_OF)
    now = refresh.race_weekend_refresh(calendar, feed, store, AS_OF)
    assert rows_of(now) == [(*r[:2], 1, *r[3:]) for r in whole[0] if r[1] == 2026]
    assert stored(spark, store) == stored(spark, whole[1])


def test_a_run_without_news_writes_nothing(spark, whole):
    def files():
        return sorted(r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(whole[1]).select("path").collect())

    before = files()
    assert refresh.race_weekend_refresh(*landed(spark), whole[1], AS_OF).count() == 0
    assert files() == before


@pytest.mark.parametrize("stopped", ["silver.write_silver", "gold.write_tables", "gold.publish_leaders", "_note"])
def test_a_stopped_run_goes_on(spark, whole, stopped, monkeypatch):
    store = tempfile.mkdtemp(prefix="refresh-")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(f"pitwall.plans.refresh.{stopped}", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.race_weekend_refresh(*landed(spark), store, AS_OF)
    again = refresh.race_weekend_refresh(*landed(spark), store, AS_OF)
    seen = whole[0] if stopped in ("silver.write_silver", "_note") else whole[0][1:]  # the refused season was done by then
    assert rows_of(again) == [(*r[:2], 0, *r[3:]) for r in seen]
    assert stored(spark, store) == stored(spark, whole[1])


def test_stages_from_the_shell(spark, whole):
    root, store = (tempfile.mkdtemp(prefix="refresh-") for _ in range(2))
    calendar, feed = landed(spark)
    calendar.write.parquet(f"{root}/race_calendar.parquet")
    feed.write.parquet(f"{root}/lap_feed.parquet")
    for stage in refresh.STAGES:
        assert cli.main(["refresh", root, store, "--stage", stage, "--as-of", AS_OF]) == 0
    assert stored(spark, store) == stored(spark, whole[1])
    assert cli.main(["refresh", root, store]) == 0


def test_a_series_without_standings_fails_before_writing(spark):
    laps = golden_feed(spark)
    root, out = (tempfile.mkdtemp(prefix="leader-") for _ in range(2))
    feed = laps.unionByName(laps.withColumns({"series": F.lit("T2"), "Stint": F.lit(None).cast("double")}))
    feed.write.parquet(f"{root}/lap_feed.parquet")
    with pytest.raises(gold.NoStandings, match="T2"):
        gold.leader_summary(spark, root)
    with pytest.raises(gold.NoStandings, match="T2"):
        gold.write_gold(spark, gold.C.clean_laps(feed), f"{out}/gold", feed=feed)
    assert gold.read_standings(spark, f"{out}/gold/driver_standings") is None
