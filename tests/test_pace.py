"""Cuts of stints against all possible cuts, and shifts that were put in."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

from pitwall.operators.pace import best_segments, pace_changes
from pitwall.plans import laps as plans


def all_cuts(times, least, penalty):
    """The best of all cuts, by trying each."""
    n, found = len(times), []
    for k in range(n // least):
        for inner in combinations(range(1, n), k):
            borders = (0, *inner, n)
            parts = [times[a:b] for a, b in zip(borders, borders[1:])]
            if min(map(len, parts)) >= least:
                cost = sum(sum(t * t for t in p) - Fraction(sum(p) ** 2, len(p)) for p in parts) + penalty * len(parts)
                found.append((cost, len(parts), inner, [i for i, p in enumerate(parts, 1) for _ in p]))
    return min(found)[-1]


def test_the_cut_is_the_best_of_all():
    draw = random.Random(7)
    for _ in range(300):
        times = [draw.choice([90, 91, 93, 97]) for _ in range(draw.randint(3, 12))]
        assert best_segments(times, 3, penalty := draw.choice([1, 5, 20])) == all_cuts(times, 3, penalty)


def test_shifts_are_found_and_no_lap_is_lost(spark, roots):
    # Invented stints: a steady one, and one that loses two seconds from lap 12 on.
    ms = 1_000_000
    rows = [("T1", 2026, 1, "R", car, 1, lap, (90_000 + 10 * (lap % 3) + (2000 if car == 2 and lap >= 12 else 0)) * ms, True, None, None)
            for car in (1, 2) for lap in range(2, 22)]
    laps = spark.createDataFrame(rows, "series string, season long, round_number long, session_type string, DriverNumber long, Stint long, LapNumber long, "
                                       "LapTime long, is_green_flag boolean, PitInTime long, PitOutTime long")
    got = sorted((r.DriverNumber, r.segment_no, r.first_lap, r.last_lap, r.laps, None if r.change_ms is None else round(r.change_ms, -1)) for r in pace_changes(laps).collect())
    assert got == [(1, 1, 2, 21, 20, None), (2, 1, 2, 11, 10, None), (2, 2, 12, 21, 10, 2000)]
    segments = plans.pace_changes(spark, roots["sf0.01"]).groupBy("series", "season", "round_number", "session_type", "DriverNumber", "Stint").agg({"laps": "sum"}).collect()
    green = {tuple(r[:6]): r.green_laps for r in plans.stint_summary(spark, roots["sf0.01"]).select(
        "series", "season", "round_number", "session_type", "DriverNumber", "Stint", "green_laps").collect() if r.green_laps >= 3}
    assert {tuple(r[:6]): r[6] for r in segments} == green
