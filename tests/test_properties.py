"""Properties that hold whatever the data: partitioning does not change
results, cleaning leaves keys unique, points add up."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.operators import clean as C
from pitwall.operators import standings as S
from pitwall.operators.report import round_report


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_report_does_not_depend_on_partitioning(spark, roots):
    feed = spark.read.parquet(f"{roots['odd']}/lap_feed.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(round_report(C.clean_laps_lenient(feed.repartition(1))))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(round_report(C.clean_laps_lenient(feed.repartition(7, "row_order"))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_silver_keys_are_unique(spark, roots):
    feed = spark.read.parquet(f"{roots['odd']}/lap_feed.parquet")
    silver = C.clean_laps_lenient(feed)
    assert silver.select("row_order").distinct().count() == silver.count()
    race = C.race_laps(silver)
    key = ["series", "season", "round_number", "session_type", "DriverNumber", "LapNumber"]
    assert race.select(*key).distinct().count() == race.count()


def test_points_add_up(spark, roots):
    feed = spark.read.parquet(f"{roots['sf0.01']}/lap_feed.parquet")
    report = round_report(C.clean_laps(feed))
    drivers = S.driver_standings(report)
    total = report.where(F.col("DriverNumber").isNotNull()).agg(F.sum("Points")).first()[0]
    assert drivers.agg(F.sum("Points")).first()[0] == total
    with_team = drivers.where(F.col("Team").isNotNull()).agg(F.sum("Points")).first()[0]
    assert S.team_standings(drivers).agg(F.sum("Points")).first()[0] == with_team
    last = S.standings_progression(report)
    final = last.join(
        last.groupBy("series", "season").agg(F.max("round_number").alias("round_number")),
        ["series", "season", "round_number"],
    ).select("series", "season", "DriverNumber", F.col("cum_points").alias("Points"))
    assert _rows(final) == _rows(drivers.select("series", "season", "DriverNumber", "Points"))
