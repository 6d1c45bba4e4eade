"""Command line: run a named job over a landing folder, or the run after a race weekend.

    python -m pitwall list
    python -m pitwall run round_report /data/landing /data/out/round_report
    python -m pitwall run driver_standings /data/landing /data/out/ds --format json
    python -m pitwall refresh /data/landing /data/store
    python -m pitwall refresh /data/landing /data/store --stage gold

A job's result is written with Spark (Parquet by default) to the output folder,
replacing it.  ``refresh`` loads, cleans, scores and publishes what is new in the landing
folder, or does one of these stages.  The session comes from ``pitwall.session.build_session``; on
a cluster, submit with ``spark-submit -m pitwall`` so the cluster's master and
``spark.checkpoint.dir`` apply.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans import gold, ingest, laps, models, profile, ratings, refresh, results, silver, streams, telemetry
from pitwall.session import build_session
from pitwall.sources.tables import read_calendar, read_lap_feed

MODULES = [silver, gold, ingest, profile, laps, results, telemetry, streams, ratings, models]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, root)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith(("_", "write_", "run_", "read_")) or not callable(fn):
                continue
            if getattr(fn, "__module__", None) != module.__name__ or isinstance(fn, type):
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "root"] and not extra_required:
                found[name] = fn
    return found


def refresh_stage(spark: SparkSession, root: str, store: str, stage: str | None, as_of: str | None) -> DataFrame:
    """The seasons or sessions that one stage has worked on, or those of all stages."""
    if stage in ("silver", "gold"):
        return {"silver": refresh.clean, "gold": refresh.score}[stage](spark, store)
    if stage == "publish":
        return refresh.publish(spark, store, now=as_of)
    run = refresh.load if stage == "load" else refresh.race_weekend_refresh
    return run(read_calendar(spark, root), read_lap_feed(spark, root), store, as_of)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the landed tables")
    run.add_argument("out", help="output folder (replaced)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None)
    weekend = sub.add_parser("refresh", help="load newly landed sessions and rebuild what depends on them")
    weekend.add_argument("root", help="folder holding the landed tables")
    weekend.add_argument("store", help="folder of the stored tables")
    weekend.add_argument("--stage", choices=refresh.STAGES, help="one stage only")
    weekend.add_argument("--as-of", help="run clock as an ISO-8601 instant; now by default")
    weekend.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.command == "refresh":
        spark = build_session(args.master or "local[*]")
        refresh_stage(spark, args.root, args.store, args.stage, args.as_of).show(1000, truncate=False)
        return 0
    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'pitwall list'")
    spark = build_session(args.master or "local[*]")
    df = registry[args.job](spark, args.root)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    return 0
