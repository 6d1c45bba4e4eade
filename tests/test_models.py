"""Ratings, graph and sketch jobs against brute-force versions on small inputs.

The classifications and laps below are made up for the tests.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from pitwall.models import graph, learned, sketches
from pitwall.operators import clean as C
from pitwall.operators.telemetry import clean_samples

REPORT_COLS = ("series string, season long, round_number long, session_type string, "
               "DriverNumber long, Position string")

# (season, round, type, car, place) of three short seasons of one series.
RESULTS = [
    (2025, 1, "R", 1, "1"), (2025, 1, "R", 2, "2"), (2025, 1, "R", 3, "3"),
    (2025, 1, "S", 2, "1"), (2025, 1, "S", 1, "2"), (2025, 1, "S", 3, "DNF"),
    (2025, 2, "R", 3, "1"), (2025, 2, "R", 1, "2"), (2025, 2, "R", 2, "2"),
    (2026, 1, "R", 4, "1"), (2026, 1, "R", 1, "2"), (2026, 1, "R", 2, "3"),
    (2026, 2, "R", 2, "1"), (2026, 2, "R", 4, "2"), (2026, 2, "R", 1, "3"),
]


def _report(spark):
    return spark.createDataFrame([("T1", *r) for r in RESULTS], REPORT_COLS)


def _elo_by_hand():
    rating, count = {}, {}
    order = sorted({(s, r, 0 if t == "R" else 1) for s, r, t, _, _ in RESULTS})
    for s, r, t in order:
        rows = [(c, int(p)) for s2, r2, t2, c, p in RESULTS
                if (s2, r2, 0 if t2 == "R" else 1) == (s, r, t) and p.isdigit()]
        for c, _ in rows:
            rating.setdefault(c, 1500.0)
            count[c] = count.get(c, 0) + 1
        n = len(rows)
        if n < 2:
            continue
        before = dict(rating)
        for c, p in rows:
            total = 0.0
            for d, q in rows:
                if d == c:
                    continue
                score = 1.0 if p < q else 0.5 if p == q else 0.0
                total += score - 1 / (1 + 10 ** ((before[d] - before[c]) / 400))
            rating[c] = before[c] + 32 / (n - 1) * total
    return rating, count


def test_components_of_a_long_chain_of_teams_are_one(spark):
    # Each season a made-up driver joins the next one's team: a chain of 150 drivers.
    rows = [("T1", f"D{(i + k) * 37 % 151:03d}", 1900 + i, f"team {i}") for i in range(149) for k in (0, 1)]
    laps = spark.createDataFrame([*rows, ("T2", "D000", 1900, None)], "series string, Driver string, season long, Team string")
    got = {(r.series, r.component, r.size) for r in graph.teammate_components(laps).collect()}
    assert got == {("T1", "D000", 150), ("T2", "D000", 1)}


def test_teammate_components_match_union_find(spark):
    laps = spark.createDataFrame(
        [("T1", "AAA", 2025, "Red"), ("T1", "BBB", 2025, "Red"), ("T1", "BBB", 2026, "Blue"),
         ("T1", "CCC", 2026, "Blue"), ("T1", "DDD", 2026, "Green"), ("T1", "EEE", 2025, None),
         ("T2", "AAA", 2025, "Red"), ("T2", "ZZZ", 2026, "Red")],
        "series string, Driver string, season long, Team string",
    )
    got = {(r.series, r.Driver): (r.component, r.size) for r in graph.teammate_components(laps).collect()}
    assert got == {
        ("T1", "AAA"): ("AAA", 3), ("T1", "BBB"): ("AAA", 3), ("T1", "CCC"): ("AAA", 3),
        ("T1", "DDD"): ("DDD", 1), ("T1", "EEE"): ("EEE", 1),
        ("T2", "AAA"): ("AAA", 1), ("T2", "ZZZ"): ("ZZZ", 1),
    }


def test_quantiles_within_rank_bound(spark, roots):
    laps = C.race_laps(C.clean_laps_lenient(spark.read.parquet(f"{roots['sf0.01']}/lap_feed.parquet")))
    q = sketches.lap_time_quantiles(laps).collect()
    for row in q:
        times = sorted(
            r.LapTime for r in laps.where(
                (F.col("round_number") == row.round_number) & (F.col("session_type") == row.session_type)
                & F.col("LapTime").isNotNull()).select("LapTime").collect()
        )
        n = len(times)
        assert n == row.n
        for frac, value in ((0.1, row.q10), (0.5, row.q50), (0.9, row.q90)):
            ranks = [i + 1 for i, t in enumerate(times) if t == value]
            target = math.ceil(frac * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_and_heavy_hitters(spark, roots):
    tel = spark.read.parquet(f"{roots['sf0.01']}/car_telemetry.parquet")
    exact = clean_samples(tel).groupBy("series", "season").count().collect()
    est = {(r.series, r.season): r for r in sketches.distinct_samples(tel).collect()}
    for r in exact:
        assert abs(est[(r.series, r.season)].distinct_estimate - r["count"]) <= 0.05 * r["count"]
    total = tel.count()
    counts = {r.DriverNumber: r["count"] for r in tel.groupBy("DriverNumber").count().collect()}
    hitters = {r.DriverNumber: r.est_rows for r in sketches.heavy_hitter_cars(tel).collect()}
    for car, c in counts.items():
        if c >= 0.05 * total:
            assert car in hitters
        if c < 0.04 * total:
            assert car not in hitters
    for car, e in hitters.items():
        assert counts[car] <= e <= counts[car] + 0.01 * total


def test_stratified_sample_is_seeded_and_stratified(spark, roots):
    laps = C.race_laps(C.clean_laps_lenient(spark.read.parquet(f"{roots['odd']}/lap_feed.parquet")))
    a = sketches.stratified_sample(laps, seed=1)
    b = sketches.stratified_sample(laps, seed=1)
    c = sketches.stratified_sample(laps, seed=2)
    key = ["series", "season", "round_number", "session_type"]
    sizes = {tuple(r[k] for k in key): r["count"] for r in laps.groupBy(*key).count().collect()}
    got = {tuple(r[k] for k in key): r["count"] for r in a.groupBy(*key).count().collect()}
    assert got == {k: min(n, 5) for k, n in sizes.items()}
    assert a.select("row_order").distinct().count() == a.count()
    assert sorted(r.row_order for r in a.collect()) == sorted(r.row_order for r in b.collect())
    assert sorted(r.row_order for r in a.collect()) != sorted(r.row_order for r in c.collect())


def test_one_wild_value_of_a_steady_sensor_is_an_anomaly(spark):
    # Invented samples of one car in one gear; the last has a faulty speed.
    rows = [("T1", 2026, 1, "R", 7, t, 200.0 if t < 50 else 390.0, 10_000.0, 5) for t in range(51)]
    samples = spark.createDataFrame(rows, "series string, season long, round_number long, session_type string, DriverNumber long, "
                                          "SessionTime long, Speed double, RPM double, nGear long")
    circuits = spark.createDataFrame([("T1", 2026, 1, "X")], "series string, season long, round_number long, circuit string")
    found = learned.telemetry_anomalies(samples, circuits).where("is_anomaly").collect()
    assert [r.SessionTime for r in found] == [50]
