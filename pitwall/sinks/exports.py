"""Exports of reports and standings for the web and for spreadsheets.

Every writer replaces only the partitions present in the frame it writes
(dynamic partition overwrite), so loading one season or session leaves the
others untouched.  JSON documents are built per group with ``collect_list``;
a group is one session or one season table, so its size is bounded by the
grid, never by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall import SEASON_KEY, SESSION_KEY

REPORT_JSON_FIELDS = [
    "Driver", "DriverNumber", "LapNumber", "Team", "Position", "season", "round_number",
    "event_name", "session_type", "Points", "PersonalBest", "IsFastestLap", "series",
]

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      fmt: str = "parquet", tasks: int | None = None, **options: str) -> None:
    """Write ``df`` under ``path`` replacing only the partitions it contains.

    Tasks move their own files to the staging folder (version 2 of Hadoop's committer), so
    that with very many sessions this isn't left to a single thread.  Nothing is visible
    under ``path`` before all tasks have ended.  Spark chooses the number of tasks by the
    size of ``df``; many partitions of few rows need ``tasks``, or one task writes them all.
    """
    # Dealt by the columns themselves, rows that already lie so would keep Spark's number of tasks.
    dealt = df.repartition(tasks, F.xxhash64(*partition_cols)) if tasks else df.repartition(*partition_cols)
    writer = (
        dealt
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .partitionBy(*partition_cols)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def ordered_json_array(rank: Column, fields: Sequence[Column]) -> Column:
    """Aggregate: one compact JSON array of the group's rows in ``rank`` order,
    with nulls written."""
    pairs = F.collect_list(F.struct(rank.alias("k"), F.struct(*fields).alias("v")))
    rows = F.transform(F.array_sort(pairs), lambda x: x["v"])
    return F.to_json(rows, _JSON_OPTIONS)


def report_json(report: DataFrame) -> DataFrame:
    """One row per session with its classification as a JSON array.

    Best laps are whole milliseconds (nanoseconds divided by one million,
    truncated).
    """
    fields = [
        F.expr("PersonalBest div 1000000").alias("PersonalBest") if c == "PersonalBest"
        else F.col(c)
        for c in REPORT_JSON_FIELDS
    ]
    return report.groupBy(*SESSION_KEY).agg(
        ordered_json_array(F.col("report_rank"), fields).alias("json")
    )


def season_json(table: DataFrame, fields: Sequence[Column | str],
                rank_col: str = "standing_rank") -> DataFrame:
    """One row per series and season with the table as a JSON array."""
    cols = [F.col(c) if isinstance(c, str) else c for c in fields]
    return table.groupBy(*SEASON_KEY).agg(
        ordered_json_array(F.col(rank_col), cols).alias("json")
    )


def write_reports(report: DataFrame, parquet_root: str, json_root: str) -> None:
    """Parquet report and one JSON file per session, both by session key."""
    tasks = report.sparkSession.sparkContext.defaultParallelism
    write_partitioned(report, parquet_root, SESSION_KEY, tasks=tasks)
    write_partitioned(report_json(report), json_root, SESSION_KEY, fmt="text", tasks=tasks)


DRIVER_JSON_FIELDS = ["DriverNumber", "Points", "Driver", "Team", "season", "series"]


def write_driver_standings(drivers: DataFrame, parquet_root: str, json_root: str) -> None:
    """Driver standings as Parquet and as one JSON array per season."""
    write_partitioned(drivers, parquet_root, SEASON_KEY)
    docs = season_json(drivers, DRIVER_JSON_FIELDS)
    write_partitioned(docs, json_root, SEASON_KEY, fmt="text")


def write_team_standings(teams: DataFrame, parquet_root: str, json_root: str) -> None:
    """Team standings as Parquet and JSON; the exported season key is ``Season``."""
    write_partitioned(teams, parquet_root, SEASON_KEY)
    docs = season_json(
        teams, ["Team", "Points", F.col("season").alias("Season"), "series"]
    )
    write_partitioned(docs, json_root, SEASON_KEY, fmt="text")


def write_csv(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """A table as CSV with a header; null as an empty field, quotes in text doubled."""
    writer = df.write.mode("overwrite").option("header", "true").option("nullValue", "").option("escape", '"')
    if partition_cols:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols)
    writer.csv(path)


CSV_COLUMNS = ["index", "DriverNumber", "Points", "Driver", "Team", "season", "series"]


def standings_csv_rows(drivers: DataFrame) -> DataFrame:
    """Driver standings with the zero-based ``index`` of the spreadsheet export."""
    return drivers.select(
        "series", "season", (F.col("standing_rank") - 1).cast("long").alias("index"),
        "DriverNumber", "Points", "Driver", "Team",
    )


def write_standings_csv(drivers: DataFrame, csv_root: str) -> None:
    """One CSV file with header per series and season.

    Folders are ``table=<series>_<season>`` so that the file itself can keep
    its ``season`` and ``series`` columns; all rows of a season are routed to
    one task, which writes one file.
    """
    rows = standings_csv_rows(drivers).withColumn(
        "table", F.concat_ws("_", "series", F.col("season").cast("string"))
    )
    ordered = rows.repartition("table").sortWithinPartitions("table", "index")
    (
        ordered.select(*CSV_COLUMNS, "table")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .partitionBy("table")
        .csv(csv_root)
    )


def leader_json(docs: DataFrame) -> DataFrame:
    """Each leader document as indented JSON text."""
    body = F.struct("season", "title", "tagline", "leader", "lastUpdated")
    return docs.select(
        *SEASON_KEY, F.to_json(body, {"pretty": "true", "ignoreNullFields": "false"})
        .alias("json")
    )


def write_leader_documents(docs: DataFrame, root: str) -> None:
    """One indented JSON document per series and season."""
    write_partitioned(leader_json(docs), root, SEASON_KEY, fmt="text")
