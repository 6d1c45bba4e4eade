"""Championship tables built from session reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SEASON_KEY
from pitwall.functions.timeparse import clock_literal
from pitwall.session import materialize

DRIVER_STANDINGS_COLUMNS = [
    "series", "season", "DriverNumber", "Driver", "Team", "Points", "standing_rank",
]
TEAM_STANDINGS_COLUMNS = ["series", "season", "Team", "Points", "standing_rank"]


def _first_non_null(col: str, order: F.Column) -> F.Column:
    """Value of ``col`` on the earliest row (by ``order``) where it is not null."""
    return F.min_by(col, F.when(F.col(col).isNotNull(), order))


def driver_standings(report: DataFrame) -> DataFrame:
    """Drivers' championship per series and season.

    Points are summed per car number over race and sprint rows, filler rows
    included.  ``Driver`` and ``Team`` are the first non-null values in the
    order round, session type (R before S), report rank, so a driver who
    changed team stays with the first.  Ranked by points, then number; there
    is no countback.
    """
    order = F.struct("round_number", "session_type", "report_rank")
    agg = (
        report.where(F.col("DriverNumber").isNotNull())
        .groupBy(*SEASON_KEY, "DriverNumber")
        .agg(
            _first_non_null("Driver", order).alias("Driver"),
            _first_non_null("Team", order).alias("Team"),
            F.sum("Points").cast("long").alias("Points"),
        )
    )
    w = Window.partitionBy(*SEASON_KEY).orderBy(F.desc("Points"), F.asc("DriverNumber"))
    return agg.withColumn("standing_rank", F.row_number().over(w).cast("long")).select(
        *DRIVER_STANDINGS_COLUMNS
    )


def team_standings(drivers: DataFrame) -> DataFrame:
    """Constructors' championship summed from driver standings.

    Each driver's points go to their first team; rows without a team are
    dropped.  Ranked by points, then team name in code-point order.
    """
    agg = (
        drivers.where(F.col("Team").isNotNull())
        .groupBy(*SEASON_KEY, "Team")
        .agg(F.sum("Points").cast("long").alias("Points"))
    )
    w = Window.partitionBy(*SEASON_KEY).orderBy(F.desc("Points"), F.asc("Team"))
    return agg.withColumn("standing_rank", F.row_number().over(w).cast("long")).select(
        *TEAM_STANDINGS_COLUMNS
    )


def leader_documents(
    standings: DataFrame,
    title: str = "Championship leader",
    tagline: str = "Live standings after the latest round",
    now: dt.datetime | str | None = None,
) -> DataFrame:
    """One website document per series and season naming the standings leader."""
    clock = clock_literal(now)
    last_updated = F.date_format(
        F.to_utc_timestamp(clock, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )
    top = standings.where(F.col("standing_rank") == 1)
    return top.select(
        "series",
        "season",
        F.lit(title).alias("title"),
        F.lit(tagline).alias("tagline"),
        F.struct(
            F.lit(1).cast("long").alias("position"),
            F.col("Driver").alias("driver"),
            F.col("Team").alias("team"),
            F.col("Points").cast("long").alias("points"),
        ).alias("leader"),
        last_updated.alias("lastUpdated"),
    )


def standings_or_rebuild(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Stored standings for every season they cover, however old; rebuilt
    standings for the other seasons.  Nothing is merged within a season."""
    stored = stored.select(*DRIVER_STANDINGS_COLUMNS)
    covered = stored.select(*SEASON_KEY).distinct()
    fresh = rebuilt.select(*DRIVER_STANDINGS_COLUMNS).join(covered, SEASON_KEY, "left_anti")
    return stored.unionByName(fresh)


def standings_progression(report: DataFrame) -> DataFrame:
    """Championship table after every round of each season.

    One row per round with report rows and per car number appearing anywhere
    in that season.  The grid of (round, number) is the equi-join of the
    season's rounds with its numbers: its size is the output size.
    """
    rep = report.where(F.col("DriverNumber").isNotNull())
    # Points per car and round feed three branches; checkpoint the small table.
    per_round = materialize(rep.groupBy(*SEASON_KEY, "round_number", "DriverNumber").agg(
        F.sum("Points").cast("long").alias("pts")
    ))
    rounds = per_round.select(*SEASON_KEY, "round_number").distinct()
    numbers = per_round.select(*SEASON_KEY, "DriverNumber").distinct()
    grid = rounds.join(numbers, SEASON_KEY)
    full = grid.join(per_round, [*SEASON_KEY, "round_number", "DriverNumber"], "left")
    cum_w = (
        Window.partitionBy(*SEASON_KEY, "DriverNumber")
        .orderBy("round_number")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full = full.withColumn(
        "cum_points", F.sum(F.coalesce("pts", F.lit(0))).over(cum_w).cast("long")
    )
    rank_w = Window.partitionBy(*SEASON_KEY, "round_number").orderBy(
        F.desc("cum_points"), F.asc("DriverNumber")
    )
    return full.withColumn("rank_after", F.row_number().over(rank_w).cast("long")).select(
        *SEASON_KEY, "round_number", "DriverNumber", "cum_points", "rank_after"
    )


def points_by_round(report: DataFrame) -> DataFrame:
    """One row per driver and season with a map of round to points scored."""
    per_round = (
        report.where(F.col("DriverNumber").isNotNull())
        .groupBy(*SEASON_KEY, "DriverNumber", "round_number")
        .agg(F.sum("Points").cast("long").alias("pts"))
    )
    return per_round.groupBy(*SEASON_KEY, "DriverNumber").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct("round_number", "pts")))
        ).alias("points_by_round"),
        F.sum("pts").cast("long").alias("total"),
    )


def team_points_rollup(report: DataFrame) -> DataFrame:
    """Points by team and session type with team and season subtotals.

    Unlike the constructors' table, each report row credits its own team.
    Built with ``rollup``, so the three levels share one aggregation.
    """
    rep = report.where(F.col("Team").isNotNull())
    rolled = rep.rollup("series", "season", "Team", "session_type").agg(
        F.sum("Points").cast("long").alias("points"),
        F.count(F.lit(1)).cast("long").alias("rows_counted"),
        F.grouping_id().alias("_g"),
    )
    level = (
        F.when(F.col("_g") == 0, "type")
        .when(F.col("_g") == 1, "team")
        .when(F.col("_g") == 3, "season")
    )
    return rolled.withColumn("level", level).where(F.col("level").isNotNull()).select(
        "series", "season", "Team", "session_type", "level", "points", "rows_counted"
    )


def fastest_lap_tally(report: DataFrame) -> DataFrame:
    """Sessions per car number in which it set the fastest lap, per season."""
    sessions = (
        report.where(F.col("IsFastestLap"))
        .select(*SEASON_KEY, "round_number", "session_type", "DriverNumber")
        .distinct()
    )
    return sessions.groupBy(*SEASON_KEY, "DriverNumber").agg(
        F.count_if(F.col("session_type") == "R").cast("long").alias("races"),
        F.count_if(F.col("session_type") == "S").cast("long").alias("sprints"),
        F.count(F.lit(1)).cast("long").alias("total"),
    )


def title_contention(progression: DataFrame, calendar: DataFrame) -> DataFrame:
    """After each round, which drivers can still mathematically win the title.

    ``max_left`` is 25 for every later calendar round plus 8 for every later
    round with a sprint.  It is computed by unioning report rounds into the
    season's calendar rounds and taking a reverse running sum, so no pair of
    rounds is ever formed.
    """
    progression = materialize(progression)
    cal = (
        calendar.where(~F.col("is_testing") & F.col("RoundNumber").isNotNull())
        .groupBy("series", "season", F.col("RoundNumber").alias("round_number"))
        .agg(F.max(F.col("EventFormat") == "sprint_qualifying").alias("has_sprint"))
        .select(
            *SEASON_KEY, "round_number",
            (F.lit(25) + F.when(F.col("has_sprint"), 8).otherwise(0)).alias("value"),
            F.lit(1).alias("is_cal"),
        )
    )
    marks = progression.select(*SEASON_KEY, "round_number").distinct().select(
        *SEASON_KEY, "round_number", F.lit(0).alias("value"), F.lit(0).alias("is_cal")
    )
    events = cal.unionByName(marks)
    # Reverse running sum by round; a report mark sorts before the calendar
    # row of its own round, so it sums the strictly later rounds only.
    w = (
        Window.partitionBy(*SEASON_KEY)
        .orderBy(F.desc("round_number"), F.asc("is_cal"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    left = (
        events.withColumn("run", F.sum("value").over(w))
        .where(F.col("is_cal") == 0)
        .select(*SEASON_KEY, "round_number", F.col("run").cast("long").alias("max_left"))
    )
    lead_w = Window.partitionBy(*SEASON_KEY, "round_number")
    prog = progression.withColumn(
        "leader_points", F.max("cum_points").over(lead_w).cast("long")
    )
    return prog.join(left, [*SEASON_KEY, "round_number"], "left").select(
        *SEASON_KEY, "round_number", "DriverNumber", "cum_points", "leader_points",
        F.coalesce("max_left", F.lit(0)).cast("long").alias("max_left"),
        (F.col("cum_points") + F.coalesce("max_left", F.lit(0)) >= F.col("leader_points"))
        .alias("alive"),
    )


def driver_season_record(report: DataFrame, drivers: DataFrame) -> DataFrame:
    """Each driver's season at a glance: races, wins, podiums and retirements beside the standings.

    Only sessions count in which the car has a row of its own; rows that a report adds from
    the roster have lap number 0.
    """
    own, place = F.col("LapNumber") > 0, F.when(F.col("Position").rlike("^[0-9]+$"), F.col("Position").cast("long"))
    race = own & (F.col("session_type") == "R")
    counts = {
        "races": race, "wins": race & (place == 1), "podiums": race & (place <= 3),
        "retirements": race & F.col("Position").isin("DNF", "DNS"), "sprint_wins": own & (F.col("session_type") == "S") & (place == 1),
    }
    found = report.groupBy(*SEASON_KEY, "DriverNumber").agg(
        *(F.count_if(condition).alias(name) for name, condition in counts.items()), F.min(F.when(race, place)).alias("best_finish")
    )
    return drivers.join(found, [*SEASON_KEY, "DriverNumber"], "left").fillna(0, list(counts)).select(
        *SEASON_KEY, "DriverNumber", "Driver", "Team", "races", "wins", "podiums", "retirements", "best_finish", "sprint_wins", "Points", "standing_rank"
    )
