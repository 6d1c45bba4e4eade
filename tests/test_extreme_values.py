"""Values at the edges of what feeds deliver, and jobs without earlier data."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from pitwall.functions.numbers import decimal_to_long
from pitwall.operators.telemetry import speed_trace_delta
from pitwall.models import learned
from pitwall.plans import models
from pitwall.sinks.exports import write_csv


def test_numbers_too_large_for_long_are_missing(spark):
    texts = spark.createDataFrame([("44.0",), ("9" * 20,), ("x",), (None,)], "n string")
    assert [r[0] for r in texts.select(decimal_to_long("n", "string")).collect()] == [44, None, None, None]


def test_quotes_and_commas_survive_csv(spark, tmp_path):
    names = ['A"B,C', "plain", "a,b"]
    write_csv(spark.createDataFrame([(n, 1) for n in names], "name string, n long").coalesce(1), str(tmp_path / "out"))
    (file,) = (tmp_path / "out").glob("*.csv")
    with open(file, newline="") as lines:
        assert [r["name"] for r in csv.DictReader(lines)] == names


def test_delta_at_the_last_reference_sample(spark):
    def sample(car, time, distance, lap_time):
        return ("F", 2025, 1, "R", car, 1, time, 200.0, distance, 0, lap_time)

    rows = [sample(1, 10**9, 50.0, 90), sample(1, 2 * 10**9, 100.0, 90), sample(2, 3 * 10**9, 75.0, 95),
            sample(2, 4 * 10**9, 100.0, 95), sample(2, 5 * 10**9, 101.0, 95)]
    trace = spark.createDataFrame(rows, "series string, season long, round_number long, session_type string, DriverNumber long, "
                                  "LapNumber long, SessionTime long, Speed double, Distance double, LapStartTime long, LapTime long")
    assert [r["delta_s"] for r in speed_trace_delta(trace).orderBy("Distance").collect()] == [1.5, 2.0, None]


def test_models_keep_rows_without_an_earlier_season(spark, roots):
    for job, guess in ((models.lap_time_model, "predicted_ms"), (models.pit_stop_classifier, "pit_probability"), (models.finishing_position_model, "predicted_place")):
        rows = job(spark, roots["sf0.001"])
        assert rows.count() > 0 and rows.where(F.col(guess).isNotNull()).count() == 0


def test_every_car_on_the_grid_gets_a_predicted_place(spark):
    key = "series string, season long, round_number long, session_type string, DriverNumber long"
    cars = [("A", season, n, "R", car) for season in (2024, 2025) for n in (1, 2, 3) for car in range(1, 6)]
    grid = spark.createDataFrame([(*c, c[4]) for c in cars], f"{key}, grid long")
    # Car 5 retires each time, and the last session has not been run.
    report = spark.createDataFrame([(*c, "DNF" if c[4] == 5 else str(c[4])) for c in cars if c[1:3] != (2025, 3)], f"{key}, Position string")
    rows = learned.finishing_position_model(report, grid).collect()
    assert len(rows) == 15 and all(r["predicted_place"] is not None for r in rows)
    assert sum(r["finish"] is None for r in rows) == 7
