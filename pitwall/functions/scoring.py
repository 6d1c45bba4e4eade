"""Championship scoring and classification labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points for places 1 to 10 of a race, and 1 to 8 of a sprint; lower places
# score nothing and there is no fastest-lap bonus.
RACE_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
SPRINT_POINTS = (8, 7, 6, 5, 4, 3, 2, 1)


def _points_map(table: Sequence[int]) -> Column:
    pairs = []
    for place, points in enumerate(table, start=1):
        pairs += [F.lit(place).cast("long"), F.lit(points).cast("long")]
    return F.create_map(*pairs)


def normalize_session_type(c: Column | str) -> Column:
    """``R`` or ``S``; null or any other value counts as a race."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin("R", "S"), c).otherwise(F.lit("R"))


def assign_points(
    place: Column,
    session_type: Column,
    race_points: Sequence[int] = RACE_POINTS,
    sprint_points: Sequence[int] = SPRINT_POINTS,
) -> Column:
    """Points for a whole-number place; unplaced or out of the points gives 0."""
    table = F.when(session_type == "R", _points_map(race_points)).otherwise(
        _points_map(sprint_points)
    )
    return F.coalesce(F.try_element_at(table, place), F.lit(0).cast("long"))


def classify_position(place: Column, personal_best: Column) -> Column:
    """Place as text; an unplaced car is ``DNF`` if it set a time, else ``DNS``."""
    return (
        F.when(place.isNotNull(), place.cast("string"))
        .when(personal_best.isNotNull(), F.lit("DNF"))
        .otherwise(F.lit("DNS"))
    )
