"""Bronze to silver: repeat removal, typing, normalisation and quality flags.

The landed feed delivers some laps more than once.  The first delivery of a
lap wins; later repeats and corrections are audit material (see
``pitwall.operators.audit``), never silver.  Five numbers are required
(``DriverNumber, LapNumber, Stint, TyreLife, TrackStatus``).  In strict mode a
series and season with one unreadable required value is left out as a whole
and reported as failed; in lenient mode only the offending rows are set aside
in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall import SEASON_KEY
from pitwall.functions.numbers import decimal_to_long, nan_to_null
from pitwall.functions.text import clean_text, strip_text
from pitwall.operators.common import first_per_key, require_columns

REQUIRED_NUMBERS = ["DriverNumber", "LapNumber", "Stint", "TyreLife", "TrackStatus"]

SILVER_COLUMNS = [
    "row_order", "series", "season", "round_number", "event_name", "session_type",
    "Time", "Driver", "DriverNumber", "LapTime", "LapNumber", "Stint",
    "PitOutTime", "PitInTime", "Sector1Time", "Sector2Time", "Sector3Time",
    "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST", "IsPersonalBest", "Compound",
    "TyreLife", "FreshTyre", "Team", "TrackStatus", "Position", "source",
    "is_LapTime_not_na", "is_pit_out_time_not_na", "is_pit_in_time_not_na",
    "is_s1_notna", "is_s2_notna", "is_s3_notna", "is_sector_complete",
    "is_speed_complete", "is_green_flag", "is_position_not_na",
]

SPEEDS = ["SpeedI1", "SpeedI2", "SpeedFL", "SpeedST"]

SESSION_REPEAT_KEY = ["series", "season", "round_number", "_st", "Driver", "LapNumber"]
ROUND_REPEAT_KEY = ["series", "season", "round_number", "Driver", "LapNumber"]


def _with_clean_type(feed: DataFrame) -> DataFrame:
    return feed.withColumn("_st", clean_text("session_type"))


FEED_COLUMNS_NEEDED = [
    "row_order", "series", "season", "round_number", "event_name", "session_type", "Time",
    "Driver", "DriverNumber", "LapTime", "LapNumber", "Stint", "PitOutTime", "PitInTime",
    "Sector1Time", "Sector2Time", "Sector3Time", "SpeedI1", "SpeedI2", "SpeedFL", "SpeedST",
    "IsPersonalBest", "Compound", "TyreLife", "FreshTyre", "Team", "TrackStatus", "Position",
]


def first_deliveries(feed: DataFrame, round_key: bool = False) -> DataFrame:
    """Feed rows that are the first delivery of their lap.

    The session-aware key is ``series, season, round_number`` plus the cleaned
    session type, the raw driver text and the lap number.  With ``round_key``
    the session type is left out of the key and a race row wins over a sprint
    row of the same driver and lap number (null types last), then the least
    ``row_order``.
    """
    df = _with_clean_type(require_columns(feed, FEED_COLUMNS_NEEDED))
    if round_key:
        kept = first_per_key(df, ROUND_REPEAT_KEY, [F.asc_nulls_last("_st"), "row_order"])
    else:
        kept = first_per_key(df, SESSION_REPEAT_KEY, ["row_order"])
    return kept


def _required_parsed(df: DataFrame) -> DataFrame:
    """Add ``_p_<name>`` with each required number read as long.

    Done in its own projection so each text column is stripped and parsed
    once per row; later expressions refer to the parsed columns.
    """
    types = dict(df.dtypes)
    return df.select(
        "*", *[decimal_to_long(c, types.get(c, "string")).alias(f"_p_{c}") for c in REQUIRED_NUMBERS]
    )


def _bad_columns() -> Column:
    """Names of required columns that did not parse, in their fixed order."""
    flags = [F.when(F.col(f"_p_{c}").isNull(), F.lit(c)) for c in REQUIRED_NUMBERS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def typed_laps(kept: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Silver projection of first deliveries, plus ``_bad`` (array of bad columns)
    and any ``passthrough`` columns carried unchanged."""
    staged = _required_parsed(kept).select(
        "*", *[nan_to_null(c).alias(f"_n_{c}") for c in [*SPEEDS, "Position"]]
    )
    speeds = {c: F.col(f"_n_{c}") for c in SPEEDS}
    sectors_ok = [F.col(f"Sector{i}Time").isNotNull() for i in (1, 2, 3)]
    speed_ok = [speeds[c].isNotNull() for c in SPEEDS]
    position = F.col("_n_Position")
    cols = {
        "row_order": F.col("row_order"),
        "series": F.col("series"),
        "season": F.col("season"),
        "round_number": F.col("round_number"),
        "event_name": clean_text("event_name"),
        "session_type": F.col("_st"),
        "Time": F.col("Time"),
        "Driver": clean_text("Driver"),
        "DriverNumber": F.col("_p_DriverNumber"),
        "LapTime": F.col("LapTime"),
        "LapNumber": F.col("_p_LapNumber"),
        "Stint": F.col("_p_Stint"),
        "PitOutTime": F.col("PitOutTime"),
        "PitInTime": F.col("PitInTime"),
        "Sector1Time": F.col("Sector1Time"),
        "Sector2Time": F.col("Sector2Time"),
        "Sector3Time": F.col("Sector3Time"),
        **speeds,
        "IsPersonalBest": F.col("IsPersonalBest").cast("boolean"),
        "Compound": clean_text("Compound"),
        "TyreLife": F.col("_p_TyreLife"),
        "FreshTyre": F.col("FreshTyre").cast("boolean"),
        "Team": strip_text("Team"),
        "TrackStatus": F.col("_p_TrackStatus"),
        "Position": position,
        "source": F.col("source") if "source" in kept.columns else F.lit(None).cast("string"),
        "is_LapTime_not_na": F.col("LapTime").isNotNull(),
        "is_pit_out_time_not_na": F.col("PitOutTime").isNotNull(),
        "is_pit_in_time_not_na": F.col("PitInTime").isNotNull(),
        "is_s1_notna": sectors_ok[0],
        "is_s2_notna": sectors_ok[1],
        "is_s3_notna": sectors_ok[2],
        "is_sector_complete": sectors_ok[0] & sectors_ok[1] & sectors_ok[2],
        "is_speed_complete": speed_ok[0] & speed_ok[1] & speed_ok[2] & speed_ok[3],
        "is_green_flag": F.coalesce(F.col("_p_TrackStatus") == 1, F.lit(False)),
        "is_position_not_na": position.isNotNull(),
    }
    projected = [expr.alias(name) for name, expr in cols.items()]
    return staged.select(*projected, _bad_columns().alias("_bad"), *passthrough)


def failed_seasons(typed: DataFrame) -> DataFrame:
    """``series, season`` pairs holding an unreadable required number.

    One row per pair; computed with a partial aggregate, so its size is the
    number of failing seasons, not the number of laps.
    """
    return typed.where(F.size("_bad") > 0).select(*SEASON_KEY).distinct()


def failed_seasons_of_feed(feed: DataFrame) -> DataFrame:
    """Failing ``series, season`` pairs straight from the feed (session-aware key).

    A season fails when the first delivery of some lap has an unreadable
    required number.  ``min_by(bad, row_order)`` per lap key finds that first
    delivery's flag with a hash aggregate on narrow columns (partial
    aggregation, no sort), so the check stays cheap next to the full cleaning.
    """
    parsed = _required_parsed(_with_clean_type(feed))
    bad = F.greatest(*[F.col(f"_p_{c}").isNull() for c in REQUIRED_NUMBERS])
    first = parsed.groupBy(*SESSION_REPEAT_KEY).agg(
        F.min_by(bad, F.col("row_order")).alias("_bad")
    )
    return first.where("_bad").select("series", "season").distinct()


def clean_laps(feed: DataFrame, round_key: bool = False) -> DataFrame:
    """Strict silver: every kept lap of every season without a bad required number."""
    typed = typed_laps(first_deliveries(feed, round_key=round_key))
    bad = failed_seasons(typed) if round_key else failed_seasons_of_feed(feed)
    good = typed.join(bad, SEASON_KEY, "left_anti")
    return good.select(*SILVER_COLUMNS)


def quarantine_bad_laps(feed: DataFrame) -> DataFrame:
    """Kept lap rows whose required numbers are missing or unparsable."""
    typed = typed_laps(first_deliveries(feed))
    return typed.where(F.size("_bad") > 0).select(
        "row_order", "series", "season", "round_number", "session_type", "Driver",
        F.col("_bad").alias("bad_columns"),
    )


def clean_laps_lenient(feed: DataFrame) -> DataFrame:
    """Silver that never fails a season: quarantined rows are simply left out."""
    typed = typed_laps(first_deliveries(feed))
    return typed.where(F.size("_bad") == 0).select(*SILVER_COLUMNS)


def split_lenient(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lenient silver and its quarantine from one typed plan."""
    typed = typed_laps(first_deliveries(feed))
    silver = typed.where(F.size("_bad") == 0).select(*SILVER_COLUMNS)
    quarantine = typed.where(F.size("_bad") > 0).select(
        "row_order", "series", "season", "round_number", "session_type", "Driver",
        F.col("_bad").alias("bad_columns"),
    )
    return silver, quarantine


def race_laps(silver: DataFrame) -> DataFrame:
    """Silver laps with null or unknown session types counted as races, first
    row per session, car and lap number: the common input of lap analytics."""
    from pitwall.functions.scoring import normalize_session_type

    df = silver.withColumn("session_type", normalize_session_type("session_type"))
    return first_per_key(
        df, ["series", "season", "round_number", "session_type", "DriverNumber", "LapNumber"],
        ["row_order"],
    )
