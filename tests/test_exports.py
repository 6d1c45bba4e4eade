"""Writers: partition replacement, JSON documents and CSV exports."""

from __future__ import annotations

import csv
import json
import tempfile
from pathlib import Path

from pitwall.operators import clean as C
from pitwall.operators import standings as S
from pitwall.operators.report import round_report
from pitwall.plans.gold import write_gold
from pitwall.sinks import exports
from tests.fixtures import NS, feed_frame, golden_feed, lap_row


def _files(root: str, suffix: str) -> list[Path]:
    return sorted(p for p in Path(root).rglob(f"*{suffix}") if not p.name.startswith("."))


def test_report_json_is_one_ordered_array_with_nulls(spark):
    report = round_report(C.clean_laps(golden_feed(spark)))
    docs = {(r.round_number, r.session_type): r.json for r in exports.report_json(report).collect()}
    rows = json.loads(docs[(1, "R")])
    assert [r["Driver"] for r in rows] == ["AAA", "BBB", "CCC", "DDD", "BBB", "EEE"]
    assert list(rows[0]) == exports.REPORT_JSON_FIELDS
    assert rows[0]["PersonalBest"] == 89 * 1000
    assert rows[3]["PersonalBest"] is None and "PersonalBest" in rows[3]


def test_write_gold_layout_and_partition_replacement(spark):
    out = tempfile.mkdtemp(prefix="gold-")
    silver = C.clean_laps(golden_feed(spark))
    write_gold(spark, silver, out, now="2026-04-01T00:00:00Z")
    assert len(_files(f"{out}/report_json", ".txt")) == 3
    leader = json.loads(_files(f"{out}/leader", ".txt")[0].read_text())
    assert leader["leader"] == {"position": 1, "driver": "BBB", "team": "Red", "points": 51}
    assert leader["lastUpdated"].endswith("Z")
    # Rewriting one season leaves another season's partitions in place.
    other = silver.withColumn("season", silver["season"] + 1)
    write_gold(spark, other, out)
    seasons = {p.name for p in Path(f"{out}/driver_standings/series=T1").iterdir()}
    assert seasons == {"season=2026", "season=2027"}


def test_standings_csv_header_and_index(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    drivers = S.driver_standings(round_report(C.clean_laps(golden_feed(spark))))
    exports.write_standings_csv(drivers, out)
    files = _files(out, ".csv")
    assert len(files) == 1
    with files[0].open() as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["index", "DriverNumber", "Points", "Driver", "Team", "season", "series"]
    assert [r[0] for r in rows[1:]] == ["0", "1", "2", "3", "4"]
    assert rows[1][3] == "BBB"


def test_personal_best_in_report_is_nanoseconds(spark):
    report = round_report(C.clean_laps(golden_feed(spark)))
    best = report.where("session_type = 'R' AND round_number = 2 AND Driver = 'EEE'").first()
    assert best.PersonalBest == 94 * NS


def test_reports_of_many_sessions_are_written_by_several_tasks(spark, tmp_path):
    laps = [lap_row(i, round_number=i) for i in range(1, 41)]  # made-up sessions of one lap
    exports.write_reports(round_report(C.clean_laps(feed_frame(spark, laps))), str(tmp_path / "reports"), str(tmp_path / "json"))
    for kind in ("reports", "json"):
        files = [f.name for f in (tmp_path / kind).rglob("part-*")]
        assert len(files) == 40 and len({name[:10] for name in files}) > 1
