"""Duels, tyre patterns, track states and result versions against plain loops over built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from pitwall.operators import laps as L
from pitwall.operators import results as R
from pitwall.operators import strategy as G
from pitwall.plans import laps as plans
from tests.conftest import rows_of

SESSION = ("T1", 2026, 1, "R")
KEY = "series string, season long, round_number long, session_type string"


def invented_race(draw, session):
    """Laps of eight cars that stop on any lap, some without a position, and the duels among all pairs of stops."""
    rows, stops = [], set()
    for car in range(1, 9):
        time, own = 0, draw.sample(range(2, 22), draw.randint(0, 3))
        for lap in range(1, last := draw.randint(20, 25)):
            time += draw.randint(80, 99) + 20 * (lap - 1 in own)
            rows.append((*session, lap, car, time, None if draw.random() < 0.05 else 1.0, time if lap in own else None, time if lap - 1 in own else None, "SOFT"))
        stops |= {(car, lap) for lap in own if lap + 1 < last}
    time = {(r[5], r[4]): r[6] for r in rows if r[7] is not None}
    duels = []
    for car, k in stops:
        for rival, m in stops:
            ahead = [c for c in range(1, 9) if {(c, k - 1), (car, k - 1)} <= set(time) and (time[c, k - 1], c) < (time[car, k - 1], car)]
            if not ahead or rival != max(ahead, key=lambda c: (time[c, k - 1], c)) or m <= k:
                continue
            if any((rival, x) in stops for x in range(k, m)) or any((car, x) in stops for x in range(k + 1, m + 1)):
                continue
            if {(car, m + 1), (rival, m + 1)} <= set(time):
                before, after = time[car, k - 1] - time[rival, k - 1], time[car, m + 1] - time[rival, m + 1]
                duels.append((*session, car, k, rival, m, before, after, before - after, after < 0))
    return rows, duels


def test_duels_are_those_of_all_pairs_of_stops(spark):
    draw = random.Random(3)
    races = [invented_race(draw, ("T1", 2026, rnd, "R")) for rnd in range(1, 13)]
    columns = "LapNumber long, DriverNumber long, Time long, Position double, PitInTime long, PitOutTime long, Compound string"
    laps = spark.createDataFrame([r for rows, _ in races for r in rows], f"{KEY}, {columns}")
    got = rows_of(G.undercut_duels(L.pit_stops(laps), L.gaps_by_lap(laps)))
    assert got == sorted((d for _, duels in races for d in duels), key=repr)
    assert {x[-1] for x in got} == {True, False}


def test_tyre_patterns_are_those_of_a_plain_loop(spark, roots):
    strategies = {}
    for r in plans.stint_summary(spark, roots["sf0.01"]).orderBy("Stint").collect():
        if r.session_type == "R" and r.compound is not None:
            strategies.setdefault((r.series, r.season, r.round_number, r.DriverNumber), []).append(r.compound)
    starts, cars = Counter(), Counter()
    for (series, season, *_), own in strategies.items():
        starts[series, season] += 1
        cars.update({(series, season, part) for n in range(1, len(own) + 1) for part in combinations(own, n)})
    want = {(*k, n, starts[k[:2]]) for k, n in cars.items() if 100 * n >= 5 * starts[k[:2]]}
    got = plans.tyre_strategy_patterns(spark, roots["sf0.01"]).collect()
    assert {(r.series, r.season, tuple(r.pattern), r.cars, r.starts) for r in got} == want and len(got) == len(want) > 5
    assert all(r.share == r.cars / r.starts for r in got)
    assert G.tyre_strategy_patterns(plans.stint_summary(spark, roots["sf0.01"]).limit(0)).count() == 0


def test_periods_cover_each_second_that_a_lap_covers(spark):
    draw = random.Random(1)
    rows = []
    for i in range(150):  # invented laps; some end before they start
        start = draw.randrange(2000)
        rows.append((*SESSION, i, draw.randrange(5), start, start + draw.randint(-3, 12), draw.choice(["1", "12", "4", "67", "5", "24", ""])))
    laps = spark.createDataFrame(rows, f"{KEY}, LapNumber long, DriverNumber long, LapStartTime long, Time long, TrackStatusText string")
    got = L.track_status_periods(laps).collect()
    for state, digits in {"sc": "4", "vsc": "67", "red": "5", "yellow": "2"}.items():
        spans = [(r[6], r[7]) for r in rows if r[7] >= r[6] and set(digits) & set(r[8])]
        own = sorted((p for p in got if p.status == state), key=lambda p: p.start_ns)
        assert [p.period_no for p in own] == list(range(1, len(own) + 1))
        assert all(a.end_ns < b.start_ns for a, b in zip(own, own[1:]))
        halves = {t for s, e in spans for t in range(2 * s, 2 * e + 1)}  # half seconds tell laps that touch from others
        assert halves == {t for p in own for t in range(2 * p.start_ns, 2 * p.end_ns + 1)}


def test_any_instant_gives_the_version_valid_then(spark):
    draw = random.Random(2)
    start, rows = dt.datetime(2026, 3, 1), []
    for version in range(8):  # invented classifications; a car may be missing, and rows may be repeated
        at = start + dt.timedelta(hours=3 * version)
        for car in "123":
            if draw.random() < 0.8:
                place = draw.choice([1.0, 2.0, None, float("nan")])
                rows += [(*SESSION, car, at, f"C{car}", draw.choice([None, "Red"]), place, "1", "Finished")] * draw.randint(1, 2)
    results = spark.createDataFrame(rows, f"{KEY}, DriverNumber string, published_at timestamp_ntz, Abbreviation string, TeamName string, "
                                          "Position double, ClassifiedPosition string, Status string")
    history = R.results_history(results).cache()
    assert history.count() < len({(r[4], r[5]) for r in rows})
    for hours in range(-1, 25):
        instant = start + dt.timedelta(hours=hours)
        last = max((r[5] for r in rows if r[5] <= instant), default=None)
        want = {(*r[4:5], *r[6:8], None if r[8] != r[8] else r[8], *r[9:]) for r in rows if r[5] == last}
        valid = R.results_at(history, F.lit(instant).cast("timestamp_ntz")).drop("series", "season", "round_number", "session_type", "valid_from", "valid_to")
        assert sorted(map(tuple, valid.collect()), key=repr) == sorted(want, key=repr)
