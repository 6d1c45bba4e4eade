"""Lap analytics over silver: running order, gaps, stints, pit stops, sectors,
speed traps, pace and consistency.

All of these read *race laps*: lenient silver with null or unknown session
types counted as races and the first row per session, car and lap number
(:func:`pitwall.operators.clean.race_laps`).  Windows are partitioned by a
session and a car or a lap, so each window partition is bounded by the length
of one session, whatever the number of seasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SEASON_KEY, SESSION_KEY
from pitwall.functions.numbers import decimal_to_long
from pitwall.functions.scoring import normalize_session_type
from pitwall.functions.text import strip_text
from pitwall.operators.clean import first_deliveries

CAR_KEY = [*SESSION_KEY, "DriverNumber"]


def clean_green(df: DataFrame) -> Column:
    """A clean green-flag lap: timed, green, no pit entry or exit, not lap 1."""
    return (
        F.col("LapTime").isNotNull()
        & F.col("is_green_flag")
        & F.col("PitInTime").isNull()
        & F.col("PitOutTime").isNull()
        & (F.col("LapNumber") > 1)
    )


def personal_best(silver: DataFrame) -> DataFrame:
    """Each car's least lap time per session and the first lap that set it."""
    df = silver.withColumn("session_type", normalize_session_type("session_type"))
    return (
        df.where(F.col("DriverNumber").isNotNull())
        .groupBy(*CAR_KEY)
        .agg(
            F.min("LapTime").alias("PersonalBest"),
            F.min_by(
                "LapNumber",
                F.when(F.col("LapTime").isNotNull(), F.struct("LapTime", "LapNumber")),
            ).alias("best_lap"),
        )
    )


def driver_roster(silver: DataFrame) -> DataFrame:
    """Distinct driver, number and team per series, season and session type,
    with the number of rounds in which that combination has laps."""
    df = silver.withColumn("session_type", normalize_session_type("session_type"))
    return df.groupBy(
        "series", "season", "session_type", "Driver", "DriverNumber", "Team"
    ).agg(F.countDistinct("round_number").cast("long").alias("sessions"))


def lap_chart(laps: DataFrame) -> DataFrame:
    """Car numbers in position order after every lap of every session.

    One ``collect_list`` per session and lap: a group is one lap of one
    session, so it holds at most one row per car.
    """
    placed = laps.where(F.col("Position").isNotNull() & F.col("DriverNumber").isNotNull())
    agg = placed.groupBy(*SESSION_KEY, "LapNumber").agg(
        F.array_sort(F.collect_list(F.struct("Position", "DriverNumber"))).alias("_o")
    )
    return agg.select(
        *SESSION_KEY, "LapNumber",
        F.transform("_o", lambda x: x["DriverNumber"]).alias("running_order"),
        F.size("_o").cast("long").alias("cars"),
    )


def gaps_by_lap(laps: DataFrame) -> DataFrame:
    """Gap to the leader and interval to the car ahead at the end of each lap."""
    placed = laps.where(F.col("Position").isNotNull())
    lap_w = Window.partitionBy(*SESSION_KEY, "LapNumber")
    ordered = lap_w.orderBy("Time", "DriverNumber")
    return placed.select(
        *SESSION_KEY, "LapNumber", "DriverNumber",
        F.row_number().over(ordered).cast("long").alias("order_on_lap"),
        (F.col("Time") - F.min("Time").over(lap_w)).alias("gap_ns"),
        (F.col("Time") - F.lag("Time").over(ordered)).alias("interval_ns"),
    )


def stint_summary(laps: DataFrame) -> DataFrame:
    """One line per tyre stint with compound, laps, tyre age and green pace."""
    green = clean_green(laps)
    df = laps.where(F.col("DriverNumber").isNotNull() & F.col("Stint").isNotNull())
    return df.groupBy(*CAR_KEY, "Stint").agg(
        F.min_by("Compound", F.when(F.col("Compound").isNotNull(), F.col("LapNumber")))
        .alias("compound"),
        F.count(F.lit(1)).cast("long").alias("laps"),
        F.min("LapNumber").alias("first_lap"),
        F.max("LapNumber").alias("last_lap"),
        F.min_by("TyreLife", "LapNumber").alias("start_tyre_life"),
        F.count_if(green).cast("long").alias("green_laps"),
        (F.avg(F.when(green, F.col("LapTime"))) / F.lit(1e6)).alias("mean_green_ms"),
    )


def pit_stops(laps: DataFrame) -> DataFrame:
    """Pit stops: an entry on lap k followed by an exit on lap k+1.

    The next lap comes from ``lead`` over the car's laps in the session, so no
    join is needed.
    """
    w = Window.partitionBy(*CAR_KEY).orderBy("LapNumber")
    nxt = laps.where(F.col("DriverNumber").isNotNull()).select(
        *CAR_KEY, "LapNumber", "PitInTime", "Compound",
        F.lead("LapNumber").over(w).alias("n_lap"),
        F.lead("PitOutTime").over(w).alias("n_out"),
        F.lead("Compound").over(w).alias("n_compound"),
    )
    stops = nxt.where(
        F.col("PitInTime").isNotNull()
        & (F.col("n_lap") == F.col("LapNumber") + 1)
        & F.col("n_out").isNotNull()
    )
    sw = Window.partitionBy(*CAR_KEY).orderBy("LapNumber")
    return stops.select(
        *CAR_KEY,
        F.row_number().over(sw).cast("long").alias("stop_number"),
        F.col("LapNumber").alias("in_lap"),
        (F.col("n_out") - F.col("PitInTime")).alias("pit_lane_ns"),
        F.col("Compound").alias("compound_before"),
        F.col("n_compound").alias("compound_after"),
    )


def _unpivot(df: DataFrame, ids: list[str], values: dict[str, str], name: str,
             value: str) -> DataFrame:
    return df.select(*ids, *[F.col(c).alias(k) for k, c in values.items()]).unpivot(
        ids, list(values), name, value
    )


def sector_bests(laps: DataFrame) -> DataFrame:
    """Fastest time in each sector of each session and the lap that set it."""
    long = _unpivot(
        laps, [*SESSION_KEY, "DriverNumber", "LapNumber"],
        {"1": "Sector1Time", "2": "Sector2Time", "3": "Sector3Time"}, "sector", "t",
    ).where(F.col("t").isNotNull())
    order = F.struct("t", F.col("DriverNumber"), F.col("LapNumber"))
    best = long.groupBy(*SESSION_KEY, "sector").agg(
        F.min_by(F.struct("t", "DriverNumber", "LapNumber"), order).alias("b")
    )
    return best.select(
        *SESSION_KEY, F.col("sector").cast("long").alias("sector"),
        F.col("b.t").alias("best_ns"), F.col("b.DriverNumber").alias("DriverNumber"),
        F.col("b.LapNumber").alias("LapNumber"),
    )


def sector_delta_to_best(laps: DataFrame) -> DataFrame:
    """Each lap's loss in every sector against the session's best time there, and where it lost most."""
    session = Window.partitionBy(*SESSION_KEY)
    losses = {f"s{i}_loss_ns": F.col(f"Sector{i}Time") - F.min(f"Sector{i}Time").over(session) for i in (1, 2, 3)}
    found = laps.select(*CAR_KEY, "LapNumber", *(loss.alias(name) for name, loss in losses.items()))
    # The greatest loss, and of equal ones the lower sector.
    lost = F.greatest(*(F.when(F.col(name) > 0, F.struct(F.col(name).alias("ns"), F.lit(-i).cast("long").alias("sector"))) for i, name in enumerate(losses, 1)))
    return found.withColumn("worst_sector", -lost["sector"])


def circuit_lap_records(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every race that set a new lap record at its circuit, in the order of the years.

    ``laps`` have the feed's ``Deleted`` flag; times struck off set no record, and neither
    does equalling one.  Races whose round the calendar doesn't place are left out.
    """
    rounds = calendar.where(~F.col("is_testing") & F.col("RoundNumber").isNotNull())
    circuits = rounds.groupBy(*SEASON_KEY, F.col("RoundNumber").alias("round_number")).agg(F.min("Location").alias("Location"))
    timed = laps.where((F.col("session_type") == "R") & F.col("LapTime").isNotNull() & ~F.coalesce("Deleted", F.lit(False)))
    best = F.min(F.struct("LapTime", "DriverNumber", "LapNumber", "Driver", "Team")).alias("best")
    races = timed.groupBy(*SEASON_KEY, "round_number").agg(best).join(circuits, [*SEASON_KEY, "round_number"])
    earlier = Window.partitionBy("series", "Location").orderBy("season", "round_number").rowsBetween(Window.unboundedPreceding, -1)
    record = F.col("best.LapTime")
    return races.withColumn("standing", F.min(record).over(earlier)).where(F.col("standing").isNull() | (record < F.col("standing"))).select(
        "series", "Location", "season", "round_number", "best.Driver", "best.DriverNumber", "best.Team", "best.LapNumber",
        record.alias("record_ns"), (F.col("standing") - record).alias("improvement_ns"),
    )


def race_laps_with(feed: DataFrame, *columns: str) -> DataFrame:
    """Race laps from lenient silver with columns of the feed that silver drops."""
    from pitwall.operators.clean import SILVER_COLUMNS, race_laps, typed_laps

    silver = typed_laps(first_deliveries(feed), passthrough=columns).where(F.size("_bad") == 0)
    return race_laps(silver.select(*SILVER_COLUMNS, *columns))


def theoretical_best_lap(laps: DataFrame) -> DataFrame:
    """Each car's ideal lap from its best three sectors against its best lap."""
    agg = laps.where(F.col("DriverNumber").isNotNull()).groupBy(*CAR_KEY).agg(
        F.min("Sector1Time").alias("best_s1"),
        F.min("Sector2Time").alias("best_s2"),
        F.min("Sector3Time").alias("best_s3"),
        F.min("LapTime").alias("best_lap_ns"),
    )
    ideal = F.col("best_s1") + F.col("best_s2") + F.col("best_s3")
    return agg.select(
        *CAR_KEY, "best_s1", "best_s2", "best_s3", ideal.alias("ideal_ns"), "best_lap_ns",
        (F.col("best_lap_ns") - ideal).alias("gain_ns"),
    )


def speed_trap_top3(laps: DataFrame) -> DataFrame:
    """The three fastest cars through each speed trap of each session."""
    long = _unpivot(
        laps, [*SESSION_KEY, "DriverNumber"],
        {"I1": "SpeedI1", "I2": "SpeedI2", "FL": "SpeedFL", "ST": "SpeedST"}, "trap", "v",
    ).where(F.col("v").isNotNull() & F.col("DriverNumber").isNotNull())
    per_car = long.groupBy(*SESSION_KEY, "trap", "DriverNumber").agg(
        F.max("v").alias("top_speed")
    )
    w = Window.partitionBy(*SESSION_KEY, "trap").orderBy(F.desc("top_speed"), "DriverNumber")
    ranked = per_car.withColumn("trap_rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("trap_rank") <= 3).select(
        *SESSION_KEY, "trap", "trap_rank", "DriverNumber", "top_speed"
    )


def race_pace(laps: DataFrame, min_laps: int = 5) -> DataFrame:
    """Pace ranking by each car's median clean green-flag lap."""
    green = laps.where(clean_green(laps) & F.col("DriverNumber").isNotNull())
    agg = green.groupBy(*CAR_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("laps"),
        (F.median("LapTime") / F.lit(1e6)).alias("median_ms"),
    ).where(F.col("laps") >= min_laps)
    sw = Window.partitionBy(*SESSION_KEY)
    rw = sw.orderBy("median_ms", "DriverNumber")
    return agg.select(
        *CAR_KEY, "laps", "median_ms",
        F.row_number().over(rw).cast("long").alias("pace_rank"),
        (F.col("median_ms") - F.min("median_ms").over(sw)).alias("delta_ms"),
    )


def driver_consistency(laps: DataFrame) -> DataFrame:
    """Spread of clean green-flag laps around each session's own mean."""
    green = laps.where(clean_green(laps) & F.col("DriverNumber").isNotNull())
    z = green.withColumn(
        "z", F.col("LapTime") - F.avg("LapTime").over(Window.partitionBy(*CAR_KEY))
    )
    agg = z.groupBy(*SEASON_KEY, "DriverNumber").agg(
        F.count(F.lit(1)).cast("long").alias("laps"),
        F.countDistinct("round_number", "session_type").cast("long").alias("sessions"),
        (F.stddev_samp("z") / F.lit(1e6)).alias("stddev_ms"),
    )
    return agg.where(F.col("laps") >= 2).select(
        *SEASON_KEY, "DriverNumber", "laps", "sessions", "stddev_ms"
    )


def track_status_summary(laps: DataFrame) -> DataFrame:
    """Laps per session run under safety car, virtual safety car, red or yellow.

    ``laps`` needs a ``TrackStatusText`` column (raw status text, trimmed).
    """
    text = F.coalesce(F.col("TrackStatusText"), F.lit(""))
    per_lap = laps.groupBy(*SESSION_KEY, "LapNumber").agg(
        F.max(text.contains("4")).alias("sc"),
        F.max(text.contains("6") | text.contains("7")).alias("vsc"),
        F.max(text.contains("5")).alias("red"),
        F.max(text.contains("2")).alias("yellow"),
    )
    return per_lap.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("laps"),
        F.count_if("sc").cast("long").alias("sc_laps"),
        F.count_if("vsc").cast("long").alias("vsc_laps"),
        F.count_if("red").cast("long").alias("red_laps"),
        F.count_if("yellow").cast("long").alias("yellow_laps"),
    )


def compound_usage(laps: DataFrame) -> DataFrame:
    """Laps per compound per team and season, and share of the team's laps."""
    agg = (
        laps.where(F.col("Team").isNotNull() & F.col("Compound").isNotNull())
        .groupBy(*SEASON_KEY, "Team", "Compound")
        .agg(F.count(F.lit(1)).cast("long").alias("laps"))
    )
    team_w = Window.partitionBy(*SEASON_KEY, "Team")
    return agg.withColumn("share", F.col("laps") / F.sum("laps").over(team_w))


def driver_team_spells(laps: DataFrame) -> DataFrame:
    """Continuous spells of a driver with one team, across seasons.

    Each session gives the team of the driver's earliest row; a new spell
    starts wherever that team differs from the previous session's (null is a
    value).  Classic gaps-and-islands with a running sum of change marks.
    """
    per_session = laps.groupBy(
        "series", "Driver", "DriverNumber", "season", "round_number", "session_type"
    ).agg(F.min_by("Team", "row_order").alias("Team"))
    person = ["series", "Driver", "DriverNumber"]
    w = Window.partitionBy(*person).orderBy("season", "round_number", "session_type")
    marked = per_session.withColumn(
        "_change",
        F.when(
            F.lag(F.struct("Team")).over(w).isNull()
            | ~F.lag("Team").over(w).eqNullSafe(F.col("Team")),
            1,
        ).otherwise(0),
    )
    spells = marked.withColumn(
        "_spell", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    agg = spells.groupBy(*person, "_spell").agg(
        F.first("Team").alias("Team"),
        F.min(F.struct("season", "round_number")).alias("_from"),
        F.max(F.struct("season", "round_number")).alias("_to"),
        F.count(F.lit(1)).cast("long").alias("sessions"),
    )
    return agg.select(
        *person, "Team",
        F.col("_from.season").alias("from_season"),
        F.col("_from.round_number").alias("from_round"),
        F.col("_to.season").alias("to_season"),
        F.col("_to.round_number").alias("to_round"),
        "sessions",
    )


TURN_PATTERN = r"(?i)TURN (\d+)"


def deleted_laps_summary(feed: DataFrame) -> DataFrame:
    """Deleted lap times per driver and season with the most named turn."""
    types = dict(feed.dtypes)
    kept = first_deliveries(feed).where(F.col("Deleted"))
    df = kept.select(
        *SEASON_KEY,
        decimal_to_long("DriverNumber", types["DriverNumber"]).alias("DriverNumber"),
        F.regexp_extract(F.coalesce("DeletedReason", F.lit("")), TURN_PATTERN, 1)
        .alias("_turn_text"),
    ).where(F.col("DriverNumber").isNotNull())
    df = df.withColumn("turn", F.when(F.col("_turn_text") != "", F.col("_turn_text").cast("long")))
    counts = df.groupBy(*SEASON_KEY, "DriverNumber").agg(
        F.count(F.lit(1)).cast("long").alias("deleted_laps")
    )
    turns = df.where(F.col("turn").isNotNull()).groupBy(
        *SEASON_KEY, "DriverNumber", "turn"
    ).agg(F.count(F.lit(1)).alias("n"))
    top = turns.groupBy(*SEASON_KEY, "DriverNumber").agg(
        F.min_by("turn", F.struct(-F.col("n"), F.col("turn"))).alias("top_turn")
    )
    return counts.join(top, [*SEASON_KEY, "DriverNumber"], "left")


#: Digits of the track-status text that stand for each kind of interruption.
TRACK_STATES = {"sc": "4", "vsc": "67", "red": "5", "yellow": "2"}


def track_status_periods(laps: DataFrame) -> DataFrame:
    """When each kind of interruption was on, pieced together from all cars' laps.

    ``laps`` have ``TrackStatusText`` and ``LapStartTime``.  A lap only says that a state
    held at some time between its start and its end, so a period is a longest stretch of
    session time that such laps cover without a gap; laps that only touch belong
    together.  Laps that end before they start are passed over.  A window holds the laps
    of one session and state.
    """
    held = F.filter(
        F.array(*(F.when(F.col("TrackStatusText").rlike(f"[{digits}]"), F.lit(state)) for state, digits in TRACK_STATES.items())),
        lambda state: state.isNotNull(),
    )
    spans = laps.where(F.col("Time") >= F.col("LapStartTime")).select(
        *SESSION_KEY, F.explode(held).alias("status"), F.col("LapStartTime").alias("start"), F.col("Time").alias("end"), "LapNumber", "DriverNumber"
    )
    order = Window.partitionBy(*SESSION_KEY, "status").orderBy("start", "end")
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= F.col("covered"), 0).otherwise(1)
    numbered = spans.withColumn("covered", covered).withColumn("begins", begins)
    period = F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("period_no")
    return numbered.select("*", period).groupBy(*SESSION_KEY, "status", "period_no").agg(
        F.min("start").alias("start_ns"), F.max("end").alias("end_ns"), F.min("LapNumber").alias("first_lap"),
        F.max("LapNumber").alias("last_lap"), F.countDistinct("DriverNumber").alias("cars"),
    )


def lenient_race_laps_with_status(feed: DataFrame) -> DataFrame:
    """Race laps from lenient silver with the trimmed raw track-status text and the lap's start."""
    from pitwall.operators.clean import SILVER_COLUMNS, race_laps, typed_laps

    kept = first_deliveries(feed)
    kept = kept.withColumn("_ts_text", strip_text(F.col("TrackStatus").cast("string")))
    silver = typed_laps(kept, passthrough=("_ts_text", "LapStartTime")).where(F.size("_bad") == 0)
    return race_laps(silver.select(*SILVER_COLUMNS, "_ts_text", "LapStartTime")).withColumnRenamed(
        "_ts_text", "TrackStatusText"
    )

