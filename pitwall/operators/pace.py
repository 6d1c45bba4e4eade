"""Where a car's pace changes within a stint."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SESSION_KEY
from pitwall.operators.laps import clean_green

STINT_KEY = [*SESSION_KEY, "DriverNumber", "Stint"]


def best_segments(times: list[int], least: int, penalty: int) -> list[int]:
    """Cut a series into segments of at least ``least`` values; returns each value's segment, from 1.

    The cut has the least sum of squared differences from the segments' means, plus
    ``penalty`` for each segment.  Of equal ones it has the fewest segments, then the
    earliest borders.  Costs are whole numbers, so that ties are ties: all are multiplied
    by a common multiple of the segments' lengths.
    """
    n = len(times)
    common = math.lcm(*range(1, n + 1))
    sums, squares = [0], [0]
    for t in times:
        sums.append(sums[-1] + t)
        squares.append(squares[-1] + t * t)
    best: list[tuple[int, int, tuple[int, ...]] | None] = [(0, 0, ())] + [None] * n  # for each beginning of the series
    for end in range(least, n + 1):
        for start in range(end - least + 1):
            if (before := best[start]) is not None:
                length = end - start
                spread = length * (squares[end] - squares[start]) - (sums[end] - sums[start]) ** 2
                cut = (before[0] + spread * (common // length) + penalty * common, before[1] + 1, (*before[2], end))
                if best[end] is None or cut < best[end]:
                    best[end] = cut
    borders = best[n][2] if best[n] else (n,)
    return [number for number, (a, b) in enumerate(zip((0, *borders), borders), 1) for _ in range(b - a)]


def pace_changes(laps: DataFrame, least_laps: int = 3, penalty_s2: int = 1) -> DataFrame:
    """Each stint's clean green laps, cut where the pace shifted for good.

    A segment has at least ``least_laps`` laps; another one must lower the laps' squared
    distance from their mean by more than ``penalty_s2`` square seconds.  Stints with
    fewer laps are left out.  A stint's laps are one row, as many as a car can drive on
    one set of tyres.
    """
    green = laps.where(clean_green(laps) & F.col("DriverNumber").isNotNull() & F.col("Stint").isNotNull())
    stints = green.groupBy(*STINT_KEY).agg(F.array_sort(F.collect_list(F.struct("LapNumber", "LapTime"))).alias("laps"))

    @F.pandas_udf("array<long>")
    def cut(times: pd.Series) -> pd.Series:
        return times.map(lambda t: best_segments([int(x) for x in t], least_laps, penalty_s2 * 10**18))

    placed = stints.where(F.size("laps") >= least_laps).withColumn("segment", cut(F.col("laps.LapTime")))
    each = placed.select(*STINT_KEY, F.explode(F.arrays_zip("laps", "segment")).alias("x")).select(*STINT_KEY, "x.laps.*", F.col("x.segment").alias("segment_no"))
    segments = each.groupBy(*STINT_KEY, "segment_no").agg(
        F.min("LapNumber").alias("first_lap"), F.max("LapNumber").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        (F.avg("LapTime") / 1e6).alias("mean_ms"),
    )
    before = F.lag("mean_ms").over(Window.partitionBy(*STINT_KEY).orderBy("segment_no"))
    return segments.withColumn("change_ms", F.col("mean_ms") - before)
