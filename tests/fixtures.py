"""Small hand-built inputs shared by tests.

All rows here are made up for the tests: invented drivers, teams and times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NS = 1_000_000_000

LAP_FEED_SCHEMA = T.StructType([
    T.StructField("row_order", T.LongType()),
    T.StructField("Time", T.LongType()),
    T.StructField("Driver", T.StringType()),
    T.StructField("DriverNumber", T.StringType()),
    T.StructField("LapTime", T.LongType()),
    T.StructField("LapNumber", T.DoubleType()),
    T.StructField("Stint", T.DoubleType()),
    T.StructField("PitOutTime", T.LongType()),
    T.StructField("PitInTime", T.LongType()),
    T.StructField("Sector1Time", T.LongType()),
    T.StructField("Sector2Time", T.LongType()),
    T.StructField("Sector3Time", T.LongType()),
    T.StructField("Sector1SessionTime", T.LongType()),
    T.StructField("Sector2SessionTime", T.LongType()),
    T.StructField("Sector3SessionTime", T.LongType()),
    T.StructField("SpeedI1", T.DoubleType()),
    T.StructField("SpeedI2", T.DoubleType()),
    T.StructField("SpeedFL", T.DoubleType()),
    T.StructField("SpeedST", T.DoubleType()),
    T.StructField("IsPersonalBest", T.BooleanType()),
    T.StructField("Compound", T.StringType()),
    T.StructField("TyreLife", T.DoubleType()),
    T.StructField("FreshTyre", T.BooleanType()),
    T.StructField("Team", T.StringType()),
    T.StructField("LapStartTime", T.LongType()),
    T.StructField("LapStartDate", T.TimestampNTZType()),
    T.StructField("TrackStatus", T.StringType()),
    T.StructField("Position", T.DoubleType()),
    T.StructField("Deleted", T.BooleanType()),
    T.StructField("DeletedReason", T.StringType()),
    T.StructField("FastF1Generated", T.BooleanType()),
    T.StructField("IsAccurate", T.BooleanType()),
    T.StructField("series", T.StringType()),
    T.StructField("season", T.LongType()),
    T.StructField("round_number", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("session_type", T.StringType()),
    T.StructField("ingested_at_utc", T.StringType()),
    T.StructField("source", T.StringType()),
])

# Fifteen invented laps of one season: (row_order, round, type, driver, number,
# team, lap, session time s, lap time s or None, position or None).
GOLDEN_LAPS = [
    (1, 1, "R", "AAA", 1, "Red", 1, 91, 91, 2),
    (2, 1, "R", "AAA", 1, "Red", 2, 180, 89, 1),
    (3, 1, "R", "BBB", 2, "Red", 1, 90, 90, 1),
    (4, 1, "R", "BBB", 2, "Red", 2, 182, 92, 2),
    (5, 1, "R", "CCC", 3, "Blue", 1, 93, 93, 3),
    (6, 1, "R", "CCC", 3, "Blue", 2, 250, None, None),
    (7, 1, "R", "DDD", 4, "Blue", 1, 40, None, None),
    (8, 1, "S", "BBB", 2, "Red", 1, 90, 90, 1),
    (9, 1, "S", "BBB", 2, "Red", 2, 181, 91, 1),
    (10, 1, "S", "DDD", 4, "Blue", 1, 92, 92, 2),
    (11, 1, "S", "DDD", 4, "Blue", 2, 185, 93, 2),
    (12, 2, "R", "AAA", 1, "Red", 1, 89, 88, 2),
    (13, 2, "R", "BBB", 2, "Blue", 1, 88, 88, 1),
    (14, 2, "R", "EEE", 5, "Green", 1, 94, 94, 3),
    (15, 2, "R", "EEE", 5, "Green", 1, 99, 99, 4),
]


def lap_row(row_order: int, **values) -> dict:
    """A lap-feed row with plausible defaults for every column."""
    row = {f.name: None for f in LAP_FEED_SCHEMA.fields}
    row.update({
        "row_order": row_order, "Time": 100 * NS, "Driver": "AAA", "DriverNumber": "1",
        "LapTime": 90 * NS, "LapNumber": 1.0, "Stint": 1.0, "Sector1Time": 30 * NS,
        "Sector2Time": 30 * NS, "Sector3Time": 30 * NS, "SpeedI1": 250.0, "SpeedI2": 260.0,
        "SpeedFL": 270.0, "SpeedST": 300.0, "IsPersonalBest": True, "Compound": "SOFT",
        "TyreLife": 1.0, "FreshTyre": True, "Team": "Red", "LapStartTime": 10 * NS,
        "TrackStatus": "1", "Position": 1.0, "Deleted": False, "FastF1Generated": False,
        "IsAccurate": True, "series": "T1", "season": 2026, "round_number": 1,
        "event_name": "Test Grand Prix", "session_type": "R",
        "ingested_at_utc": "2026-03-09T00:00:00.000000+00:00", "source": "feed",
    })
    row.update(values)
    return row


def feed_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in LAP_FEED_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], LAP_FEED_SCHEMA)


def golden_feed(spark: SparkSession) -> DataFrame:
    rows = []
    for ro, rnd, st, drv, num, team, lap, t, lt, pos in GOLDEN_LAPS:
        rows.append(lap_row(
            ro, round_number=rnd, session_type=st, Driver=drv, DriverNumber=str(num), Team=team,
            LapNumber=float(lap), Time=t * NS, LapTime=None if lt is None else lt * NS,
            Position=None if pos is None else float(pos), LapStartTime=(t - (lt or 60)) * NS,
        ))
    return feed_frame(spark, rows)
