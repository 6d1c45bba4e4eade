"""Car telemetry: clean samples, samples placed on laps, traces and usage.

Telemetry is the largest input.  Placing samples on laps is a range join
(``LapStartTime <= SessionTime <= Time``); an equi-join on session and car
alone would compare every sample with every lap of that car.  Instead each
lap span is cut into fixed time bins and joined on (session, car, bin), so a
sample meets only the one to three laps whose span touches its bin.  The
window that picks the smallest matching lap is partitioned by a superset of
the join keys and reuses the join's partitioning, with no second shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall import SESSION_KEY
from pitwall.functions.numbers import decimal_to_long, nan_to_null, truncate_to_long
from pitwall.functions.text import clean_text
from pitwall.operators.common import first_per_key
from pitwall.session import written

CAR_KEY = [*SESSION_KEY, "DriverNumber"]
SAMPLE_KEY = [*CAR_KEY, "SessionTime"]
TELEMETRY_COLUMNS = [
    "series", "season", "round_number", "session_type", "DriverNumber", "SessionTime",
    "Date", "Speed", "RPM", "nGear", "Throttle", "Brake", "DRS", "Source",
]
BIN_NS = 60 * 1_000_000_000
DRS_OPEN = (10, 12, 14)

#: Samples that one task sorts or hashes, about; more samples make more tasks.
SAMPLES_PER_TASK = 500_000


def _sample_columns(columns: list[str] | None) -> list[str]:
    if columns is None:
        return list(TELEMETRY_COLUMNS)
    return [*SAMPLE_KEY, *[c for c in columns if c not in SAMPLE_KEY]]


def _speed_as_null(df: DataFrame) -> DataFrame:
    return df.withColumn("Speed", nan_to_null("Speed")) if "Speed" in df.columns else df


def sample_tasks(telemetry: DataFrame) -> int:
    """Tasks to deal all samples to, so that the memory of one doesn't grow with the table.

    Counting a stored table reads only the row counts in its files' footers.
    """
    return max(telemetry.sparkSession.sparkContext.defaultParallelism, math.ceil(telemetry.count() / SAMPLES_PER_TASK))


def clean_samples(telemetry: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per car sample; re-sent copies once and NaN speed as null.

    Rows that share (session, car, SessionTime) are exact copies, so a plain
    ``distinct`` removes them.  Samples are dealt out by that key first: few are
    copies, so hashing them before the shuffle would only take memory.  Tasks hold
    ranges of the key, so a car's samples lie in few of them, and summaries per car
    or session stay few when they meet.
    ``columns`` (the sample key is always kept) limits what is read and shuffled
    to what a job needs; copies agree on every column, so any subset still gives
    one row per sample.
    """
    dealt = telemetry.select(*_sample_columns(columns)).repartitionByRange(sample_tasks(telemetry), *SAMPLE_KEY)
    return _speed_as_null(dealt.distinct())


def samples_with_copies(telemetry: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Telemetry with NaN speed as null and re-sent copies still present.

    For :func:`place_samples`, whose per-sample window keeps one row per
    sample anyway, so copies are removed there without a shuffle of their own.
    """
    return _speed_as_null(telemetry.select(*_sample_columns(columns)))


def lap_spans(feed: DataFrame) -> DataFrame:
    """Each lap's time span: first delivery per session, car and lap number.

    Session type is stripped and upper-cased, the car number read as a number.
    ``LapNumber`` is the truncated lap number, ``lap_key`` the value as stored.
    """
    types = dict(feed.dtypes)
    df = feed.select(
        "series", "season", "round_number",
        clean_text("session_type").alias("session_type"),
        decimal_to_long("DriverNumber", types["DriverNumber"]).alias("DriverNumber"),
        F.col("LapNumber").alias("lap_key"),
        "LapStartTime", "Time", "LapTime", "IsPersonalBest", "row_order",
    )
    kept = first_per_key(df, [*CAR_KEY, "lap_key"], ["row_order"])
    return kept.withColumn("LapNumber", truncate_to_long("lap_key"))


def _bins(start: Column, end: Column) -> Column:
    return F.sequence(F.floor(start / F.lit(BIN_NS)), F.floor(end / F.lit(BIN_NS)))


def place_samples(samples: DataFrame, spans: DataFrame, keep_outside: bool = False) -> DataFrame:
    """Samples with the lap they belong to (``LapNumber``, ``LapStartTime``).

    A sample belongs to a lap when ``LapStartTime <= SessionTime <= Time``;
    if two laps match, the smaller lap number wins.  With ``keep_outside``
    samples on no lap are kept with null lap columns.  Exactly one row per
    sample key comes out, so re-sent copies in ``samples`` are removed by the
    same window that picks the lap.  Both sides are dealt out by car and time
    bin to as many tasks as the samples need; the join and the window keep that.
    """
    tasks, key = sample_tasks(samples), [*CAR_KEY, "_bin"]
    binned = spans.where(F.col("DriverNumber").isNotNull()).select(
        *CAR_KEY, "LapNumber", "lap_key", "LapStartTime", F.col("Time").alias("LapEndTime"),
        F.explode(_bins(F.col("LapStartTime"), F.col("Time"))).alias("_bin"),
    ).repartition(tasks, *key)
    s = samples.withColumn("_bin", F.floor(F.col("SessionTime") / F.lit(BIN_NS))).repartition(tasks, *key)
    cond = [s[c] == binned[c] for c in key] + [
        s["SessionTime"] >= binned["LapStartTime"],
        s["SessionTime"] <= binned["LapEndTime"],
    ]
    joined = s.join(binned, cond, "left" if keep_outside else "inner").select(
        s["*"], binned["LapNumber"], binned["LapStartTime"], binned["LapEndTime"],
        binned["LapStartTime"].isNotNull().alias("on_lap"),
    )
    w = Window.partitionBy(*CAR_KEY, "_bin", "SessionTime").orderBy(
        F.desc("on_lap"), F.asc_nulls_last("LapNumber")
    )
    return joined.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "_bin")


def fastest_laps(spans: DataFrame, personal_best_only: bool = False) -> DataFrame:
    """Each session and car's fastest lap: least lap time, then lap number.

    With ``personal_best_only`` only laps the feed flagged as personal bests
    are candidates (``spans`` must then carry ``IsPersonalBest``).
    """
    timed = spans.where(F.col("LapTime").isNotNull() & F.col("DriverNumber").isNotNull())
    if personal_best_only:
        timed = timed.where(F.col("IsPersonalBest"))
    best = timed.groupBy(*CAR_KEY).agg(
        F.min_by(
            F.struct("LapNumber", "LapStartTime", "Time", "LapTime"),
            F.struct("LapTime", "LapNumber"),
        ).alias("b")
    )
    return best.select(
        *CAR_KEY, F.col("b.LapNumber").alias("LapNumber"),
        F.col("b.LapStartTime").alias("LapStartTime"), F.col("b.Time").alias("LapEndTime"),
        F.col("b.LapTime").alias("LapTime"),
    )


def speed_trace(samples: DataFrame, spans: DataFrame) -> DataFrame:
    """Speed against distance along each car's fastest lap of each session.

    Distance is the running sum of ``Speed / 3.6`` times the seconds since the
    previous sample, the first interval counted from the lap start.  ``samples`` may
    hold re-sent copies: only samples of the fastest laps are shuffled, and copies then
    lie side by side.
    """
    fast = written(fastest_laps(spans))
    with_speed = samples.where(F.col("Speed").isNotNull()).select(
        *CAR_KEY, "SessionTime", "Speed"
    )
    on_lap = with_speed.join(fast, CAR_KEY).where(
        (F.col("SessionTime") >= F.col("LapStartTime"))
        & (F.col("SessionTime") <= F.col("LapEndTime"))
    )
    w = Window.partitionBy(*CAR_KEY).orderBy("SessionTime")
    prev = F.lag("SessionTime").over(w)
    step = F.col("Speed") / F.lit(3.6) * (F.col("SessionTime") - F.coalesce(prev, F.col("LapStartTime"))) / F.lit(1e9)
    traced = on_lap.withColumn("_step", step).withColumn("_copy", F.coalesce(prev == F.col("SessionTime"), F.lit(False)))
    return traced.select(
        *CAR_KEY, "LapNumber", "SessionTime", "Speed",
        F.sum("_step").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("Distance"),
        "LapStartTime", "LapTime", "_copy",
    ).where("not _copy").drop("_copy")


def track_dominance(trace: DataFrame, sectors: int = 25) -> DataFrame:
    """The quickest car in each of ``sectors`` equal parts of the lap, per session.

    Each car's trace is cut by its own length, so cars whose traces differ in length
    still meet in the same part of the track.  A car's speed in a part is the mean over
    its samples.  Traces come partitioned by car, and only means are shuffled again.
    """
    length = F.max("Distance").over(Window.partitionBy(*CAR_KEY))
    part = F.floor(sectors * F.col("Distance") / F.col("_length")) + 1
    cut = trace.select(*CAR_KEY, "Speed", "Distance", length.alias("_length")).where("_length > 0")
    cars = cut.groupBy(*CAR_KEY, F.greatest(F.lit(1), F.least(F.lit(sectors), part)).cast("long").alias("mini_sector")).agg(
        F.avg("Speed").alias("speed")
    )
    best = cars.groupBy(*SESSION_KEY, "mini_sector").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("speed")).alias("slow"), "DriverNumber"))).alias("best")  # a row per car
    )
    return best.select(
        *SESSION_KEY, "mini_sector", F.col("best")[0]["DriverNumber"].alias("DriverNumber"),
        (-F.col("best")[0]["slow"]).alias("speed_kmh"), (-F.get("best", F.lit(1))["slow"]).alias("second_kmh"),
        F.size("best").cast("long").alias("cars"),
    )


def speed_trace_delta(trace: DataFrame) -> DataFrame:
    """Time lost or gained along the lap against the session's fastest car.

    The fastest car's trace (``ref_driver``) is merged with every other car's
    trace by distance inside one session window; its samples just below and
    above each distance come from ``last`` in either order, and
    the elapsed time is interpolated linearly between them.  A session window
    holds one lap per car (the fastest), so it is bounded by grid x samples
    per lap.
    """
    trace = written(trace)
    cars = trace.groupBy(*CAR_KEY).agg(F.min("LapTime").alias("lt"))
    ref = cars.groupBy(*SESSION_KEY).agg(
        F.min_by("DriverNumber", F.struct("lt", "DriverNumber")).alias("ref_driver")
    )
    t = trace.join(ref, SESSION_KEY).withColumn(
        "elapsed", F.col("SessionTime") - F.col("LapStartTime")
    ).withColumn("is_ref", F.col("DriverNumber") == F.col("ref_driver"))
    ref_pt = F.when(F.col("is_ref"), F.struct(F.col("Distance").alias("d"), F.col("elapsed").alias("e")))
    w = Window.partitionBy(*SESSION_KEY).orderBy("Distance", F.desc("is_ref"), "DriverNumber",
                                                   "SessionTime")
    below = F.last(ref_pt, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    # In reverse order this frame grows row by row too; one up to the end would be read anew for every row.
    back = Window.partitionBy(*SESSION_KEY).orderBy(F.desc("Distance"), "is_ref", F.desc("DriverNumber"), F.desc("SessionTime"))
    above = F.last(ref_pt, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0))
    merged = t.withColumn("_lo", below).withColumn("_hi", above).where(~F.col("is_ref"))
    d = F.col("Distance")
    d0, e0, d1, e1 = F.col("_lo.d"), F.col("_lo.e"), F.col("_hi.d"), F.col("_hi.e")
    interp = (
        F.when(d0 == d, e0.cast("double"))
        .when(F.col("_lo").isNull() | F.col("_hi").isNull(), F.lit(None))
        .when(d1 == d0, e0.cast("double"))
        .otherwise(e0 + (e1 - e0) * (d - d0) / (d1 - d0))
    )
    out = merged.withColumn("ref_elapsed_ns", interp)
    return out.select(
        *CAR_KEY, "SessionTime", "Distance", "ref_driver",
        ((F.col("elapsed") - F.col("ref_elapsed_ns")) / F.lit(1e9)).alias("delta_s"),
    )


def lap_telemetry_summary(placed: DataFrame) -> DataFrame:
    """Per lap with samples: counts, top and mean speed, usage shares."""
    thr = F.col("Throttle")
    agg = placed.groupBy(*CAR_KEY, "LapNumber").agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.max("Speed").alias("max_speed"),
        F.avg("Speed").alias("mean_speed"),
        F.count_if((thr >= 98) & (thr <= 100)).alias("_ft"),
        F.count_if(thr <= 100).alias("_tv"),
        F.count_if(F.col("Brake")).alias("_br"),
        F.count_if(F.col("DRS").isin(*DRS_OPEN)).alias("_drs"),
    )
    return agg.select(
        *CAR_KEY, "LapNumber", "samples", "max_speed", "mean_speed",
        F.try_divide(F.col("_ft").cast("double"), F.col("_tv")).alias("full_throttle_share"),
        F.try_divide(F.col("_br").cast("double"), F.col("samples")).alias("brake_share"),
        F.try_divide(F.col("_drs").cast("double"), F.col("samples")).alias("drs_open_share"),
    )


def telemetry_coverage(placed_all: DataFrame, spans: DataFrame) -> DataFrame:
    """Per session and car: laps, laps with samples, samples, samples on no lap."""
    tel = placed_all.groupBy(*CAR_KEY).agg(
        F.countDistinct(F.when(F.col("on_lap"), F.struct("LapNumber", "LapStartTime", "LapEndTime"))).cast("long").alias("laps_with_samples"),
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.count_if(~F.col("on_lap")).cast("long").alias("outside_samples"),
    )
    laps = spans.where(F.col("DriverNumber").isNotNull()).groupBy(*CAR_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("laps")
    )
    both = laps.join(tel, CAR_KEY, "full")
    return both.select(
        *CAR_KEY,
        F.coalesce("laps", F.lit(0)).cast("long").alias("laps"),
        F.coalesce("laps_with_samples", F.lit(0)).cast("long").alias("laps_with_samples"),
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        F.coalesce("outside_samples", F.lit(0)).cast("long").alias("outside_samples"),
    )


RUN_BIN_NS = 60 * 1_000_000_000


def _dealt(df: DataFrame, tasks: int | None, *key: str) -> DataFrame:
    return df.repartition(tasks, *key) if tasks else df


def _binned(df: DataFrame, bin_ns: int, tasks: int | None) -> DataFrame:
    return _dealt(df.withColumn("_bin", F.floor(F.col("SessionTime") / F.lit(bin_ns))), tasks, *CAR_KEY, "_bin")


def telemetry_segments(
    samples: DataFrame, gap_ns: int = 2_000_000_000, bin_ns: int = RUN_BIN_NS, tasks: int | None = None
) -> DataFrame:
    """Continuous recording segments split where samples stop for over ``gap_ns``.

    A window over a whole car's session would put a hot car in one task, so
    samples are split into fixed time bins and shuffled once, by (session,
    car, bin).  Inside a bin, ``lag`` finds the gaps and cuts the bin into
    runs, which are summarised (start, end, samples) without another
    shuffle.  Runs are few (about one per bin), and a window over a car's
    runs joins consecutive runs less than ``gap_ns`` apart into segments.
    ``tasks`` of :func:`sample_tasks` keeps tasks small on large tables.
    """
    b = _binned(samples.select(*CAR_KEY, "SessionTime"), bin_ns, tasks)
    inner = Window.partitionBy(*CAR_KEY, "_bin").orderBy("SessionTime")
    prev = F.lag("SessionTime").over(inner)
    cut = b.withColumn(
        "_cut", F.when(prev.isNull() | (F.col("SessionTime") - prev > gap_ns), 1).otherwise(0)
    ).withColumn("_run", F.sum("_cut").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    runs = cut.groupBy(*CAR_KEY, "_bin", "_run").agg(
        F.min("SessionTime").alias("start_ns"),
        F.max("SessionTime").alias("end_ns"),
        F.count(F.lit(1)).alias("n"),
    )
    across = Window.partitionBy(*CAR_KEY).orderBy("start_ns")
    prev_end = F.lag("end_ns").over(across)
    seg = runs.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("start_ns") - prev_end > gap_ns), 1).otherwise(0)
    ).withColumn(
        "segment_no",
        F.sum("_new").over(across.rowsBetween(Window.unboundedPreceding, 0)).cast("long"),
    )
    return seg.groupBy(*CAR_KEY, "segment_no").agg(
        F.min("start_ns").alias("start_ns"),
        F.max("end_ns").alias("end_ns"),
        F.sum("n").cast("long").alias("samples"),
    )


def speed_windows(samples: DataFrame, width: str = "10 seconds") -> DataFrame:
    """Tumbling event-time windows of car speed on ``Date``, epoch aligned."""
    agg = samples.groupBy(*CAR_KEY, F.window("Date", width).alias("w")).agg(
        F.count(F.lit(1)).cast("long").alias("samples"),
        F.count("Speed").cast("long").alias("speed_samples"),
        F.avg("Speed").alias("mean_speed"),
        F.max("Speed").alias("max_speed"),
    )
    return agg.select(
        *CAR_KEY, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "samples", "speed_samples", "mean_speed", "max_speed",
    )


def top_speed(samples: DataFrame) -> DataFrame:
    """Each car's highest speed per session, where first reached, and its rank."""
    agg = samples.where(F.col("Speed").isNotNull()).groupBy(*CAR_KEY).agg(
        F.max("Speed").alias("top_speed"),
        F.min_by("SessionTime", F.struct(-F.col("Speed"), F.col("SessionTime"))).alias("at_ns"),
    )
    w = Window.partitionBy(*SESSION_KEY).orderBy(F.desc("top_speed"), "DriverNumber")
    return agg.withColumn("speed_rank", F.row_number().over(w).cast("long"))


def drs_usage(
    samples: DataFrame, max_gap_ns: int = 1_000_000_000, bin_ns: int = RUN_BIN_NS, tasks: int | None = None
) -> DataFrame:
    """Time with the flap open and number of openings, per session and car.

    Each sample opens an interval to the next one; it counts when the flap is
    open and the interval is at most ``max_gap_ns``.  Samples are shuffled
    once by (session, car, time bin); pairs inside a bin are summed there,
    and each bin keeps only its first and last sample, so the pairs that
    cross bin edges are settled on a table of one row per bin.
    ``tasks`` of :func:`sample_tasks` keeps tasks small on large tables.
    """
    is_open = F.col("DRS").isin(*DRS_OPEN)
    b = _binned(samples.select(*CAR_KEY, "SessionTime", is_open.alias("_open")), bin_ns, tasks)
    inner = Window.partitionBy(*CAR_KEY, "_bin").orderBy("SessionTime")
    nxt = F.lead("SessionTime").over(inner)
    prev_open = F.lag("_open").over(inner)
    pairs = b.select(
        *CAR_KEY, "_bin", "SessionTime", "_open",
        (nxt - F.col("SessionTime")).alias("_dt"), prev_open.alias("_prev_open"),
    )
    per_bin = pairs.groupBy(*CAR_KEY, "_bin").agg(
        F.sum(F.when(F.col("_open") & (F.col("_dt") <= max_gap_ns), F.col("_dt"))).alias("_in_ns"),
        F.count_if(F.col("_open") & F.col("_prev_open").isNotNull() & ~F.col("_prev_open"))
        .alias("_in_act"),
        F.min_by(F.struct("SessionTime", "_open"), "SessionTime").alias("_first"),
        F.max_by(F.struct("SessionTime", "_open"), "SessionTime").alias("_last"),
    )
    across = Window.partitionBy(*CAR_KEY).orderBy("_bin")
    nxt_first = F.lead("_first").over(across)
    prev_last = F.lag("_last").over(across)
    edge_dt = nxt_first["SessionTime"] - F.col("_last.SessionTime")
    settled = per_bin.select(
        *CAR_KEY,
        F.coalesce("_in_ns", F.lit(0)).alias("_in_ns"),
        "_in_act",
        F.when(F.col("_last._open") & (edge_dt <= max_gap_ns), edge_dt).alias("_edge_ns"),
        F.when(
            F.col("_first._open") & ~F.coalesce(prev_last["_open"], F.lit(False)), 1
        ).otherwise(0).alias("_edge_act"),
    )
    return settled.groupBy(*CAR_KEY).agg(
        (F.sum("_in_ns") + F.coalesce(F.sum("_edge_ns"), F.lit(0))).cast("long").alias("open_ns"),
        (F.sum("_in_act") + F.sum("_edge_act")).cast("long").alias("activations"),
    )


def braking_events(placed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Brake applications per lap: a braking sample after a non-braking one.

    ``tasks`` of :func:`sample_tasks` keeps tasks small on large tables.
    """
    w = Window.partitionBy(*CAR_KEY, "LapNumber").orderBy("SessionTime")
    on_laps = placed.select(*CAR_KEY, "LapNumber", "SessionTime", "Brake")
    df = _dealt(on_laps, tasks, *CAR_KEY, "LapNumber").select(
        *CAR_KEY, "LapNumber", "Brake", F.lag("Brake").over(w).alias("_prev")
    )
    return df.groupBy(*CAR_KEY, "LapNumber").agg(
        F.count_if(F.col("Brake") & ~F.coalesce(F.col("_prev"), F.lit(False)))
        .cast("long").alias("brake_events"),
        F.count(F.lit(1)).cast("long").alias("samples"),
    )


def gear_usage(samples: DataFrame) -> DataFrame:
    """Share of each car's samples in each gear, per session."""
    agg = samples.groupBy(*CAR_KEY, "nGear").agg(F.count(F.lit(1)).cast("long").alias("samples"))
    w = Window.partitionBy(*CAR_KEY)
    return agg.withColumn("share", F.col("samples") / F.sum("samples").over(w))

