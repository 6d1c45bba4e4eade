"""Declared schemas of the landed tables, used where files may lack columns."""

from __future__ import annotations

from pyspark.sql import types as T

LAP_FEED_FIELDS = [
    ("row_order", T.LongType()), ("Time", T.LongType()), ("Driver", T.StringType()),
    ("DriverNumber", T.StringType()), ("LapTime", T.LongType()), ("LapNumber", T.DoubleType()),
    ("Stint", T.DoubleType()), ("PitOutTime", T.LongType()), ("PitInTime", T.LongType()),
    ("Sector1Time", T.LongType()), ("Sector2Time", T.LongType()), ("Sector3Time", T.LongType()),
    ("Sector1SessionTime", T.LongType()), ("Sector2SessionTime", T.LongType()),
    ("Sector3SessionTime", T.LongType()), ("SpeedI1", T.DoubleType()), ("SpeedI2", T.DoubleType()),
    ("SpeedFL", T.DoubleType()), ("SpeedST", T.DoubleType()), ("IsPersonalBest", T.BooleanType()),
    ("Compound", T.StringType()), ("TyreLife", T.DoubleType()), ("FreshTyre", T.BooleanType()),
    ("Team", T.StringType()), ("LapStartTime", T.LongType()),
    ("LapStartDate", T.TimestampNTZType()), ("TrackStatus", T.StringType()),
    ("Position", T.DoubleType()), ("Deleted", T.BooleanType()), ("DeletedReason", T.StringType()),
    ("FastF1Generated", T.BooleanType()), ("IsAccurate", T.BooleanType()),
    ("series", T.StringType()), ("season", T.LongType()), ("round_number", T.LongType()),
    ("event_name", T.StringType()), ("session_type", T.StringType()),
    ("ingested_at_utc", T.StringType()), ("source", T.StringType()),
]

LAP_FEED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LAP_FEED_FIELDS])
