"""Lap analytics jobs over lenient silver built from the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import clean as C
from pitwall.operators import laps as L
from pitwall.operators import pace as P
from pitwall.operators import strategy as G
from pitwall.sources.tables import read_calendar, read_lap_feed


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return C.clean_laps_lenient(read_lap_feed(spark, root))


def _race_laps(spark: SparkSession, root: str) -> DataFrame:
    return C.race_laps(_silver(spark, root))


def personal_best(spark: SparkSession, root: str) -> DataFrame:
    """Each car's best lap time per session."""
    return L.personal_best(_silver(spark, root))


def driver_roster(spark: SparkSession, root: str) -> DataFrame:
    """Who drove for whom, per series, season and session type."""
    return L.driver_roster(_silver(spark, root))


def lap_chart(spark: SparkSession, root: str) -> DataFrame:
    """Running order after every lap."""
    return L.lap_chart(_race_laps(spark, root))


def gaps_by_lap(spark: SparkSession, root: str) -> DataFrame:
    """Gap to the leader and to the car ahead after every lap."""
    return L.gaps_by_lap(_race_laps(spark, root))


def stint_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per tyre stint."""
    return L.stint_summary(_race_laps(spark, root))


def pit_stops(spark: SparkSession, root: str) -> DataFrame:
    """Every pit stop with time in the pit lane and tyre change."""
    return L.pit_stops(_race_laps(spark, root))


def undercut_duels(spark: SparkSession, root: str) -> DataFrame:
    """Who is ahead after both have stopped, when a car stops before the one just ahead."""
    laps = _race_laps(spark, root)
    return G.undercut_duels(L.pit_stops(laps), L.gaps_by_lap(laps))


def tyre_strategy_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Orders of tyre compounds in at least 5 percent of a season's race strategies."""
    return G.tyre_strategy_patterns(L.stint_summary(_race_laps(spark, root)))


def sector_bests(spark: SparkSession, root: str) -> DataFrame:
    """Fastest sector times per session and who set them."""
    return L.sector_bests(_race_laps(spark, root))


def sector_delta_to_best(spark: SparkSession, root: str) -> DataFrame:
    """Each lap's loss in every sector against the session's best."""
    return L.sector_delta_to_best(_race_laps(spark, root))


def circuit_lap_records(spark: SparkSession, root: str) -> DataFrame:
    """How the race lap record of each circuit fell over the years."""
    return L.circuit_lap_records(L.race_laps_with(read_lap_feed(spark, root), "Deleted"), read_calendar(spark, root))


def pace_changes(spark: SparkSession, root: str) -> DataFrame:
    """Segments of steady pace within each stint."""
    return P.pace_changes(_race_laps(spark, root))


def theoretical_best_lap(spark: SparkSession, root: str) -> DataFrame:
    """Ideal lap from best sectors against the best actual lap."""
    return L.theoretical_best_lap(_race_laps(spark, root))


def speed_trap_top3(spark: SparkSession, root: str) -> DataFrame:
    """Three fastest cars through each speed trap."""
    return L.speed_trap_top3(_race_laps(spark, root))


def race_pace(spark: SparkSession, root: str) -> DataFrame:
    """Pace ranking by median clean green-flag lap."""
    return L.race_pace(_race_laps(spark, root))


def driver_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Spread of clean green-flag laps per driver and season."""
    return L.driver_consistency(_race_laps(spark, root))


def track_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Laps under safety car, virtual safety car, red and yellow per session."""
    return L.track_status_summary(L.lenient_race_laps_with_status(read_lap_feed(spark, root)))


def track_status_periods(spark: SparkSession, root: str) -> DataFrame:
    """When the safety car, virtual safety car, red or yellow flags were out."""
    return L.track_status_periods(L.lenient_race_laps_with_status(read_lap_feed(spark, root)))


def compound_usage(spark: SparkSession, root: str) -> DataFrame:
    """Laps per tyre compound per team and season."""
    return L.compound_usage(_race_laps(spark, root))


def driver_team_spells(spark: SparkSession, root: str) -> DataFrame:
    """Continuous spells of each driver with one team."""
    return L.driver_team_spells(_race_laps(spark, root))


def deleted_laps_summary(spark: SparkSession, root: str) -> DataFrame:
    """Deleted lap times per driver and season with the most named turn."""
    return L.deleted_laps_summary(read_lap_feed(spark, root))
