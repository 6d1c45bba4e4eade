"""Connected components, and the groups of teammates that they give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import materialize


def _hang_on_least(pairs: DataFrame) -> DataFrame:
    """Link each neighbour of a node to the least of them instead of to the node."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    moved = pairs.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each node: columns ``node`` and ``root``.

    ``links`` has two columns of one orderable type; direction, repeats and links
    to itself don't matter, and a node that is null has no link.  Large and small
    stars alternate: a node's larger neighbours, then its smaller ones, are hung
    on its least neighbour.  Paths halve, so the rounds grow with the logarithm of
    the longest chain; they go on until nothing changes.  Every step aggregates
    before it shuffles, so a node with very many neighbours is no single group.
    """
    a, b = links.columns
    given = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    nodes = given.select("a").union(given.select("b")).distinct()
    stars = materialize(
        given.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        stars = materialize(_hang_on_least(large))
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return nodes.join(stars, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("root"))


def teammate_components(laps: DataFrame) -> DataFrame:
    """Groups of drivers linked through shared teams, per series.

    Drivers of one team in one season are linked to the least of them; a
    group's label is its least driver code.
    """
    member = laps.where(F.col("Driver").isNotNull()).select("series", "Driver", "season", "Team").distinct()
    node = F.struct("series", "Driver")
    first = member.where(F.col("Team").isNotNull()).groupBy("series", "season", "Team").agg(F.min("Driver").alias("first"))
    links = member.join(first, ["series", "season", "Team"]).select(
        node.alias("a"), F.struct("series", F.col("first").alias("Driver")).alias("b")
    )
    roots = connected_components(links).select("node.series", "node.Driver", F.col("root.Driver").alias("component"))
    labels = materialize(
        member.select("series", "Driver").distinct().join(roots, ["series", "Driver"], "left")
        .select("series", "Driver", F.coalesce("component", "Driver").alias("component"))
    )
    sizes = labels.groupBy("series", "component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return labels.join(sizes, ["series", "component"]).select("series", "Driver", "component", "size")
