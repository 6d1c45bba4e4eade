"""Jobs comparing official published results with the lap-derived classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators import results as R
from pitwall.plans.gold import round_report
from pitwall.sources.tables import read_results


def results_head(spark: SparkSession, root: str) -> DataFrame:
    """Top five of each session's latest official classification."""
    return R.results_head(read_results(spark, root))


def results_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published version of each car's result with the time it was valid."""
    return R.results_history(read_results(spark, root))


def positions_gained(spark: SparkSession, root: str) -> DataFrame:
    """Places gained from the grid to the lap-derived finish."""
    return R.positions_gained(round_report(spark, root), read_results(spark, root))


def results_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every difference between lap-derived and official places."""
    return R.results_reconciliation(round_report(spark, root), read_results(spark, root))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Teammate battles over the season."""
    return R.teammate_head_to_head(round_report(spark, root))
