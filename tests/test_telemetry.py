"""Telemetry operators on small built samples (all values made up for the tests)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pitwall.operators import telemetry as T

NS = 1_000_000_000
KEY = ("T1", 2026, 1, "R", 7)
SAMPLE_COLS = ("series string, season long, round_number long, session_type string, "
               "DriverNumber long, SessionTime long, Date timestamp_ntz, Speed double, RPM double, "
               "nGear long, Throttle double, Brake boolean, DRS long, Source string")


def _samples(spark, rows):
    import datetime as dt

    base = dt.datetime(2026, 3, 1, 14, 0, 0)
    out = []
    for t, speed, brake, drs in rows:
        out.append((*KEY, t, base + dt.timedelta(microseconds=t // 1000), speed, 10000.0, 5, 100.0,
                    brake, drs, "car"))
    return spark.createDataFrame(out, SAMPLE_COLS)


def _spans(spark, laps):
    rows = [(*KEY[:4], KEY[4], float(n), s, e, e - s, i) for i, (n, s, e) in enumerate(laps)]
    df = spark.createDataFrame(
        rows, "series string, season long, round_number long, session_type string, "
        "DriverNumber long, lap_key double, LapStartTime long, Time long, LapTime long, row_order long")
    return df.withColumn("LapNumber", F.col("lap_key").cast("long"))


def test_speed_trace_distances(spark):
    start = 100 * NS
    samples = _samples(spark, [
        (start + NS // 2, 180.0, False, 0), (start + NS, 216.0, False, 0),
        (start + 2 * NS, 252.0, False, 0), (start + 5 * NS // 2, 288.0, False, 0),
        (start + 2 * NS - 1, float("nan"), False, 0),
    ])
    spans = _spans(spark, [(1, start, start + 3 * NS), (2, start + 3 * NS, start + 9 * NS)])
    trace = T.speed_trace(T.clean_samples(samples), spans).orderBy("SessionTime").collect()
    assert [round(r.Distance, 6) for r in trace] == [25.0, 55.0, 125.0, 165.0]
    assert {r.LapNumber for r in trace} == {1}


def test_samples_placed_on_smaller_lap_and_outside(spark):
    samples = _samples(spark, [
        (5 * NS, 100.0, False, 0),      # before any lap
        (10 * NS, 100.0, True, 0),      # lap 1 start
        (70 * NS, 100.0, False, 0),     # shared end of lap 1 and start of lap 2
        (130 * NS, 100.0, True, 12),    # lap 2, in a later time bin
    ])
    spans = _spans(spark, [(1, 10 * NS, 70 * NS), (2, 70 * NS, 200 * NS)])
    placed = T.place_samples(T.clean_samples(samples), spans, keep_outside=True)
    got = {r.SessionTime // NS: r.LapNumber for r in placed.collect()}
    assert got == {5: None, 10: 1, 70: 1, 130: 2}
    cov = T.telemetry_coverage(placed, spans).collect()[0]
    assert (cov.laps, cov.laps_with_samples, cov.samples, cov.outside_samples) == (2, 2, 4, 1)


def test_segments_drs_and_windows(spark):
    samples = _samples(spark, [
        (0, 100.0, False, 12), (NS, 110.0, True, 12), (2 * NS, 120.0, True, 0),
        (4 * NS, 130.0, False, 10), (6 * NS + 1, 140.0, False, 10), (6 * NS + 1, 140.0, False, 10),
    ])
    clean = T.clean_samples(samples)
    segs = sorted((r.segment_no, r.samples) for r in T.telemetry_segments(clean).collect())
    assert segs == [(1, 4), (2, 1)]
    drs = T.drs_usage(clean).collect()[0]
    # Open 0->1 s and 1->2 s count; 4 s -> 6 s is over one second apart.
    assert (drs.open_ns, drs.activations) == (2 * NS, 2)
    windows = T.speed_windows(clean).collect()
    assert sum(r.samples for r in windows) == 5


def test_speed_trace_delta_interpolates(spark):
    trace = spark.createDataFrame(
        [
            (*KEY[:4], 1, 1, 100, 10.0, 0.0, 0, 80),
            (*KEY[:4], 1, 1, 200, 10.0, 100.0, 0, 80),
            (*KEY[:4], 2, 1, 150, 10.0, 50.0, 0, 90),
            (*KEY[:4], 2, 1, 400, 10.0, 150.0, 0, 90),
        ],
        "series string, season long, round_number long, session_type string, DriverNumber long, "
        "LapNumber long, SessionTime long, Speed double, Distance double, LapStartTime long, LapTime long",
    )
    rows = {r.SessionTime: r for r in T.speed_trace_delta(trace).collect()}
    assert set(rows) == {150, 400}
    assert rows[150].ref_driver == 1
    assert math.isclose(rows[150].delta_s, (150 - 150) / 1e9)
    assert rows[400].delta_s is None



def test_segments_and_drs_with_tiny_bins(spark):
    """Bin edges fall between and inside runs; results must not depend on them."""
    times = [0, NS // 2, 3 * NS, 3 * NS + NS // 2, 4 * NS, 9 * NS, 9 * NS + NS // 4]
    drs = [12, 12, 0, 10, 10, 14, 0]
    samples = T.clean_samples(_samples(spark, [(t, 100.0, False, d) for t, d in zip(times, drs)]))
    for bin_ns in (NS // 3, NS, 2 * NS, 60 * NS):
        segs = sorted((r.segment_no, r.start_ns, r.end_ns, r.samples)
                      for r in T.telemetry_segments(samples, bin_ns=bin_ns).collect())
        assert segs == [(1, 0, NS // 2, 2), (2, 3 * NS, 4 * NS, 3), (3, 9 * NS, 9 * NS + NS // 4, 2)]
        d = T.drs_usage(samples, bin_ns=bin_ns).collect()[0]
        # Open 0-0.5 s, 3.5-4 s and 9-9.25 s; openings at 0 s and 3.5 s.
        assert (d.open_ns, d.activations) == (NS // 2 + NS // 2 + NS // 4, 2)


def test_more_samples_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(T, "SAMPLES_PER_TASK", 10)
    samples = _samples(spark, [(i * NS, 200.0, i % 9 < 3, 0) for i in range(200)])
    placed = T.place_samples(samples, _spans(spark, [(1, 0, 100 * NS), (2, 100 * NS, 250 * NS)]))
    events = T.braking_events(placed, tasks=T.sample_tasks(samples))
    assert T.sample_tasks(samples) == 20
    assert [df.rdd.getNumPartitions() for df in (T.clean_samples(samples), placed, events)] == [20, 20, 20]
    assert sorted((r.LapNumber, r.samples) for r in events.collect()) == [(1, 101), (2, 99)]


def test_samples_of_a_car_lie_in_few_tasks(spark, monkeypatch):
    monkeypatch.setattr(T, "SAMPLES_PER_TASK", 10)
    one = _samples(spark, [(i * NS, 200.0, False, 0) for i in range(50)])
    cars = one.drop("DriverNumber").crossJoin(spark.range(1, 5).withColumnRenamed("id", "DriverNumber"))
    clean = T.clean_samples(cars.union(cars))
    parts = clean.groupBy("DriverNumber", F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in parts) == 200
    assert len(parts) <= 4 + T.sample_tasks(cars.union(cars)) - 1
