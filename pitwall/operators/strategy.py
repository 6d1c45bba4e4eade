"""Race strategy: pit-stop duels and tyre choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SEASON_KEY, SESSION_KEY
from pitwall.session import materialize

CAR_KEY = [*SESSION_KEY, "DriverNumber"]


def undercut_duels(stops: DataFrame, gaps: DataFrame) -> DataFrame:
    """Duels between a car that stops and the car just ahead of it, which stops later.

    ``stops`` are pit stops and ``gaps`` the cars' gaps after each lap.  The rival is
    the car ahead on the lap before the stop.  The duel is settled on the lap after the
    rival's next stop: there the gap between the two is compared with the gap before.
    No row comes from a rival that stops on the same lap or never again, from a car that
    stops again before the duel is settled, or where one of them has no gap on a lap.

    Each car and session becomes one row with its laps and stops, at most as many as a
    race has, and these rows are joined once.
    """
    ahead = F.lag("DriverNumber").over(Window.partitionBy(*SESSION_KEY, "LapNumber").orderBy("order_on_lap"))
    laps = gaps.select(*CAR_KEY, "LapNumber", F.struct("gap_ns", ahead.alias("ahead")).alias("at")).groupBy(*CAR_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("LapNumber", "at"))).alias("laps")
    )
    cars = laps.join(stops.groupBy(*CAR_KEY).agg(F.collect_set("in_lap").alias("stops")), CAR_KEY)
    rivals = cars.select(*SESSION_KEY, F.col("DriverNumber").alias("rival"), F.col("laps").alias("rival_laps"), F.col("stops").alias("rival_stops"))

    def gap(of: str, lap: F.Column) -> F.Column:
        return F.try_element_at(of, lap)["gap_ns"]

    before = F.try_element_at("laps", F.col("in_lap") - 1)
    met = cars.withColumn("in_lap", F.explode("stops")).withColumn("rival", before["ahead"]).join(rivals, [*SESSION_KEY, "rival"])
    met = met.withColumn("rival_in_lap", F.array_min(F.filter("rival_stops", lambda lap: lap >= F.col("in_lap"))))
    again = F.exists("stops", lambda lap: (lap > F.col("in_lap")) & (lap <= F.col("rival_in_lap")))
    settled = F.col("rival_in_lap") + 1
    duels = met.where((F.col("rival_in_lap") > F.col("in_lap")) & ~again).select(
        *CAR_KEY, "in_lap", "rival", "rival_in_lap",
        (before["gap_ns"] - gap("rival_laps", F.col("in_lap") - 1)).alias("gap_before_ns"),
        (gap("laps", settled) - gap("rival_laps", settled)).alias("gap_after_ns"),
    )
    return duels.where(F.col("gap_after_ns").isNotNull()).select(
        "*", (F.col("gap_before_ns") - F.col("gap_after_ns")).alias("gained_ns"), (F.col("gap_after_ns") < 0).alias("undercut")
    )


def tyre_strategy_patterns(stints: DataFrame, least_percent: int = 5) -> DataFrame:
    """Orders of tyre compounds that at least ``least_percent`` of a season's race strategies contain.

    A strategy is the list of a car's compounds in a race; it contains a pattern if the
    compounds occur in that order, with or without others in between.  Patterns grow by
    one compound a step.  Only those that are common enough grow on, as a longer one is
    never more common than its beginning; the steps end when none is left.
    """
    race = stints.where((F.col("session_type") == "R") & F.col("compound").isNotNull())
    own = race.groupBy(*CAR_KEY).agg(F.array_sort(F.collect_list(F.struct("Stint", "compound"))).alias("own"))
    # A season has few different strategies, however many cars drive them.
    strategies = materialize(own.groupBy(*SEASON_KEY, F.transform("own", lambda x: x["compound"]).alias("strategy")).agg(F.count(F.lit(1)).alias("cars")))
    starts = strategies.groupBy(*SEASON_KEY).agg(F.sum("cars").alias("starts"))
    # ``rest`` is what follows the earliest place where a strategy contains the pattern.
    open_ = strategies.select(*SEASON_KEY, "cars", F.slice("strategy", 1, 0).alias("pattern"), F.col("strategy").alias("rest"))
    found = None
    while True:
        after = F.slice("rest", F.array_position("rest", F.col("next")).cast("int") + 1, F.size("rest"))
        grown = open_.withColumn("next", F.explode(F.array_distinct("rest"))).select(
            *SEASON_KEY, "cars", F.concat("pattern", F.array("next")).alias("pattern"), after.alias("rest")
        )
        cars = grown.groupBy(*SEASON_KEY, "pattern").agg(F.sum("cars").cast("long").alias("cars")).join(starts, SEASON_KEY)
        common = materialize(cars.where(100 * F.col("cars") >= least_percent * F.col("starts")))
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            return found.select(*SEASON_KEY, "pattern", "cars", "starts", (F.col("cars") / F.col("starts")).alias("share"))
        open_ = materialize(grown.join(common.select(*SEASON_KEY, "pattern"), [*SEASON_KEY, "pattern"], "left_semi"))
