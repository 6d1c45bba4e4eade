"""Gold jobs: session reports, championship tables and web documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitwall import SEASON_KEY
from pitwall.operators import clean as C
from pitwall.operators import standings as S
from pitwall.operators.report import round_report as _round_report
from pitwall.session import materialize
from pitwall.sinks import exports
from pitwall.sources.stored import read_standings
from pitwall.sources.tables import read_calendar, read_lap_feed
from pitwall.streaming.storage import rows_in


def report_from_feed(feed: DataFrame) -> DataFrame:
    """Reports of every session from landed laps (strict silver in between)."""
    return _round_report(C.clean_laps(feed))


def round_report(spark: SparkSession, root: str) -> DataFrame:
    """Classification of every race and sprint session."""
    return report_from_feed(read_lap_feed(spark, root))


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    """Drivers' championship per series and season."""
    return S.driver_standings(round_report(spark, root))


def driver_season_record(spark: SparkSession, root: str) -> DataFrame:
    """Each driver's season at a glance."""
    report = materialize(round_report(spark, root))
    return S.driver_season_record(report, S.driver_standings(report))


def team_standings(spark: SparkSession, root: str) -> DataFrame:
    """Constructors' championship per series and season."""
    return S.team_standings(driver_standings(spark, root))


def leader_summary(
    spark: SparkSession,
    root: str,
    title: str = "Championship leader",
    tagline: str = "Live standings after the latest round",
    now: dt.datetime | str | None = None,
) -> DataFrame:
    """Website document naming each season's championship leader.

    Fails if a series that has landed laps has no standings at all.
    """
    drivers = materialize(driver_standings(spark, root))
    require_standings(read_lap_feed(spark, root), drivers)
    return S.leader_documents(drivers, title, tagline, now)


class NoStandings(ValueError):
    """Raised when a series has nothing to publish."""


def require_standings(laps: DataFrame, drivers: DataFrame) -> None:
    """Fail unless every series of ``laps``, and at least one, has standings."""
    missing = laps.select("series").distinct().join(drivers, "series", "left_anti")
    names = [r["series"] for r in missing.take(20)]
    if names or drivers.isEmpty():
        raise NoStandings(f"no standings to publish: {', '.join(map(str, names)) or 'no laps at all'}")


def report_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Each session's classification as one ordered JSON array."""
    return exports.report_json(round_report(spark, root))


def standings_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Driver standings with the zero-based row index of the CSV export."""
    return exports.standings_csv_rows(driver_standings(spark, root))


def standings_progression(spark: SparkSession, root: str) -> DataFrame:
    """Running points and rank after every round."""
    return S.standings_progression(round_report(spark, root))


def points_by_round(spark: SparkSession, root: str) -> DataFrame:
    """Points per round as a map, per driver and season."""
    return S.points_by_round(round_report(spark, root))


def team_points_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Points by team and session type with subtotals."""
    return S.team_points_rollup(round_report(spark, root))


def fastest_lap_tally(spark: SparkSession, root: str) -> DataFrame:
    """Sessions in which each car set the fastest lap."""
    return S.fastest_lap_tally(round_report(spark, root))


def title_contention(spark: SparkSession, root: str) -> DataFrame:
    """After each round, who can still win the title."""
    return S.title_contention(standings_progression(spark, root), read_calendar(spark, root))


def standings_with_fallback(spark: SparkSession, root: str, stored: DataFrame) -> DataFrame:
    """Stored standings where a season has them, else rebuilt from the laps.

    Fails when there is nothing to publish at all.
    """
    result = S.standings_or_rebuild(stored, driver_standings(spark, root))
    if result.isEmpty():
        raise ValueError("no standings: nothing stored and nothing to rebuild from")
    return result


def write_gold(
    spark: SparkSession,
    silver: DataFrame,
    gold_root: str,
    title: str = "Championship leader",
    tagline: str = "Live standings after the latest round",
    now: dt.datetime | str | None = None,
    feed: DataFrame | None = None,
) -> None:
    """Write reports, standings and leader documents under ``gold_root``.

    Fails before it writes if a series of ``feed`` (by default of ``silver``) has no
    standings.  See :func:`write_tables` and :func:`publish_leaders` for what is written.
    """
    report = materialize(_round_report(silver))
    require_standings(silver if feed is None else feed, S.driver_standings(report))
    write_tables(report, gold_root)
    publish_leaders(spark, gold_root, report, title, tagline, now)


def write_tables(report: DataFrame, gold_root: str) -> None:
    """Write reports and standings, replacing only the seasons that ``report`` has.

    Layout: ``reports/`` and ``report_json/`` by session key, and
    ``driver_standings/``, ``team_standings/``, ``standings_json/``,
    ``team_standings_json/`` and ``standings_csv/`` by series and season.  Every season
    is written whole, since a new round can change earlier reports.
    """
    base = gold_root.rstrip("/")
    exports.write_reports(report, f"{base}/reports", f"{base}/report_json")
    drivers = materialize(S.driver_standings(report))
    exports.write_driver_standings(drivers, f"{base}/driver_standings", f"{base}/standings_json")
    exports.write_team_standings(S.team_standings(drivers), f"{base}/team_standings", f"{base}/team_standings_json")
    exports.write_standings_csv(drivers, f"{base}/standings_csv")


def publish_leaders(
    spark: SparkSession,
    gold_root: str,
    seasons: DataFrame,
    title: str = "Championship leader",
    tagline: str = "Live standings after the latest round",
    now: dt.datetime | str | None = None,
) -> None:
    """Write a leader document to ``leader/`` for each of ``seasons``, from the stored standings."""
    base = gold_root.rstrip("/")
    drivers = read_standings(spark, f"{base}/driver_standings")
    if drivers is None:
        raise NoStandings(f"no stored standings under {base}")
    chosen = rows_in(drivers, seasons.select(*SEASON_KEY).distinct(), SEASON_KEY)
    exports.write_leader_documents(S.leader_documents(chosen, title, tagline, now), f"{base}/leader")
