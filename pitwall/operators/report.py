"""Session classification: who finished where, with points and best laps.

One plan classifies every race and sprint session of every season.  A car's
result is the position on its lap with the greatest session time.  The roster
of a season and session type lists every (driver, number, team) seen in it; a
roster entry with no laps in a session is still reported there, as a
non-starter or, if the number set a time for another team, a retirement.
Because the roster spans the season, a new round can change earlier reports:
the unit of recomputation is the season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SESSION_KEY
from pitwall.functions.scoring import assign_points, classify_position, normalize_session_type
from pitwall.operators.common import first_per_key
from pitwall.session import materialize

REPORT_COLUMNS = [
    "series", "season", "round_number", "session_type", "event_name", "Driver",
    "DriverNumber", "Team", "LapNumber", "Position", "Points", "PersonalBest",
    "IsFastestLap", "report_rank",
]

ROSTER_KEY = ["Driver", "DriverNumber", "Team"]


def report_laps(silver: DataFrame) -> DataFrame:
    """Silver laps as the report reads them: null or unknown session types
    become races, and the first row per session, driver and lap is kept."""
    df = silver.select(
        *SESSION_KEY, "event_name", "Driver", "DriverNumber", "Team", "LapNumber",
        "Time", "LapTime", "Position", "row_order",
    ).withColumn("session_type", normalize_session_type("session_type"))
    return first_per_key(df, [*SESSION_KEY, "Driver", "LapNumber"], ["row_order"])


def car_sessions(laps: DataFrame) -> DataFrame:
    """One row per session and car number: last lap, best lap time, and the
    (driver, team) combinations the number ran under in that session.

    The last lap is the greatest ``Time`` (null last), ties to the least
    ``row_order``.  Everything later in the report is derived from this one
    partially aggregated ``groupBy``, so the laps are shuffled once and a car
    with very many rows is reduced before the shuffle.
    """
    last_key = F.struct(
        F.col("Time").isNotNull(), F.col("Time"), (-F.col("row_order"))
    )
    last_row = F.struct(
        "Driver", "Team", "LapNumber", "Time", "Position", "event_name", "row_order"
    )
    agg = laps.groupBy(*SESSION_KEY, "DriverNumber").agg(
        F.max_by(last_row, last_key).alias("last"),
        F.min("LapTime").alias("PersonalBest"),
        F.collect_set(F.struct("Driver", "Team")).alias("combos"),
    )
    return agg.select(
        *SESSION_KEY, "DriverNumber", "PersonalBest", "combos",
        *[F.col(f"last.{c}").alias(c) for c in
          ("Driver", "Team", "LapNumber", "Time", "Position", "event_name", "row_order")],
    )


def roster(cars: DataFrame) -> DataFrame:
    """Distinct (Driver, DriverNumber, Team) per series, season and session type."""
    return cars.select(
        "series", "season", "session_type", "DriverNumber", F.explode("combos").alias("c")
    ).select(
        "series", "season", "session_type", F.col("c.Driver").alias("Driver"),
        "DriverNumber", F.col("c.Team").alias("Team"),
    ).distinct()


def filler_rows(cars: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Roster entries absent from a session's last laps, as filler rows.

    Each session is joined to the roster of its season and type (one row per
    session and roster entry: the size of the report itself), then to the
    car's own session row by number.  An entry is absent unless that row has
    the same driver and team (nulls equal).  The same join brings the
    number's best lap time in the session.
    """
    sessions = cars.groupBy(*SESSION_KEY).agg(
        F.min_by("event_name", F.struct(F.col("DriverNumber").isNull(), "DriverNumber"))
        .alias("event_name")
    )
    candidates = sessions.join(roster_df, ["series", "season", "session_type"])
    own = cars.select(
        *[F.col(c).alias(f"_o_{c}") for c in SESSION_KEY],
        F.col("DriverNumber").alias("_o_num"), F.col("Driver").alias("_d"),
        F.col("Team").alias("_t"), F.col("PersonalBest"),
    )
    cond = [F.col(c) == F.col(f"_o_{c}") for c in SESSION_KEY] + [
        F.col("DriverNumber").eqNullSafe(F.col("_o_num"))
    ]
    joined = candidates.join(own, cond, "left").withColumn(
        "_has_row", F.col("_o_season").isNotNull()
    )
    present = (
        F.col("_has_row")
        & F.col("_d").eqNullSafe(F.col("Driver"))
        & F.col("_t").eqNullSafe(F.col("Team"))
    )
    missing = joined.where(~present)
    return missing.select(
        *SESSION_KEY, *ROSTER_KEY, "event_name",
        F.lit(0).cast("long").alias("LapNumber"),
        F.lit(None).cast("long").alias("Time"),
        F.lit(None).cast("double").alias("Position"),
        "PersonalBest",
    )


def round_report(silver: DataFrame) -> DataFrame:
    """Classification of every session: one row per last lap plus filler rows.

    Columns are :data:`REPORT_COLUMNS`.  ``report_rank`` orders a session by
    place (unplaced as 100), then ``Time`` descending (latest retirement first,
    filler rows last), then number, team and driver.  The fastest-lap holder
    and the rank come from two windows over the same session partitioning.
    """
    # One row per car and session, read by four branches below: checkpoint it
    # once (about one row per seventy laps) instead of recomputing the laps.
    cars = materialize(car_sessions(report_laps(silver)))
    rows = cars.select(
        *SESSION_KEY, *ROSTER_KEY, "event_name", F.col("LapNumber").cast("long"),
        "Time", "Position", "PersonalBest",
    ).unionByName(filler_rows(cars, roster(cars)))
    place = F.col("Position").cast("long")
    session = Window.partitionBy(*SESSION_KEY)
    fastest = F.min_by(
        "DriverNumber",
        F.when(F.col("PersonalBest").isNotNull(), F.struct("PersonalBest", "DriverNumber")),
    ).over(session)
    rows = rows.select(
        *SESSION_KEY, "event_name", *ROSTER_KEY, "LapNumber", "Time",
        place.alias("_place"),
        classify_position(place, F.col("PersonalBest")).alias("Position"),
        assign_points(place, F.col("session_type")).alias("Points"),
        "PersonalBest",
        F.coalesce(fastest == F.col("DriverNumber"), F.lit(False)).alias("IsFastestLap"),
    )
    w = session.orderBy(
        F.coalesce(F.col("_place"), F.lit(100)),
        F.desc_nulls_last("Time"),
        F.asc_nulls_last("DriverNumber"),
        F.asc_nulls_last("Team"),
        F.asc_nulls_last("Driver"),
    )
    return rows.withColumn("report_rank", F.row_number().over(w).cast("long")).select(
        *REPORT_COLUMNS
    )
