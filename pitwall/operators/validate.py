"""Row-level validation of the landed lap feed, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.numbers import decimal_to_long
from pitwall.functions.text import clean_text, strip_text

# Rule names in the order they are checked.
RULES = ["driver_number", "lap_number", "stint", "tyre_life", "track_status",
         "session_type", "repeat"]


def validate_rows(feed: DataFrame) -> DataFrame:
    """One row per feed row and broken rule; rows breaking none are absent.

    The repeat rule marks every delivery of a lap after the first, on the
    session-aware key (series, season, round, cleaned session type, raw
    driver, lap number).
    """
    types = dict(feed.dtypes)
    st = clean_text("session_type")
    w = Window.partitionBy("series", "season", "round_number", st, "Driver", "LapNumber") \
        .orderBy("row_order")
    checks = {
        "driver_number": decimal_to_long("DriverNumber", types["DriverNumber"]).isNull(),
        "lap_number": decimal_to_long("LapNumber", types["LapNumber"]).isNull(),
        "stint": decimal_to_long("Stint", types["Stint"]).isNull(),
        "tyre_life": decimal_to_long("TyreLife", types["TyreLife"]).isNull(),
        "track_status": ~F.coalesce(
            strip_text(F.col("TrackStatus").cast("string")).rlike(r"^[0-9]+$"), F.lit(False)
        ),
        "session_type": ~F.coalesce(st.isin("R", "S"), F.lit(False)),
        "repeat": F.col("_delivery") > 1,
    }
    broken = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in RULES]), lambda x: x.isNotNull()
    )
    numbered = feed.withColumn("_delivery", F.row_number().over(w))
    return numbered.select("row_order", F.explode(broken).alias("rule"))
