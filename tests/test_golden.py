"""The worked example: fifteen laps, their reports and standings."""

from __future__ import annotations

from pitwall.operators import clean as C
from pitwall.operators import standings as S
from pitwall.operators.report import round_report
from tests.fixtures import NS, golden_feed

EXPECTED_REPORT = [
    # round, type, rank, driver, team, lap, position, points, best lap s, fastest
    (1, "R", 1, "AAA", "Red", 2, "1", 25, 89, True),
    (1, "R", 2, "BBB", "Red", 2, "2", 18, 90, False),
    (1, "R", 3, "CCC", "Blue", 2, "DNF", 0, 93, False),
    (1, "R", 4, "DDD", "Blue", 1, "DNS", 0, None, False),
    (1, "R", 5, "BBB", "Blue", 0, "DNF", 0, 90, False),
    (1, "R", 6, "EEE", "Green", 0, "DNS", 0, None, False),
    (1, "S", 1, "BBB", "Red", 2, "1", 8, 90, True),
    (1, "S", 2, "DDD", "Blue", 2, "2", 7, 92, False),
    (2, "R", 1, "BBB", "Blue", 1, "1", 25, 88, False),
    (2, "R", 2, "AAA", "Red", 1, "2", 18, 88, True),
    (2, "R", 3, "EEE", "Green", 1, "3", 15, 94, False),
    (2, "R", 4, "BBB", "Red", 0, "DNF", 0, 88, False),
    (2, "R", 5, "CCC", "Blue", 0, "DNS", 0, None, False),
    (2, "R", 6, "DDD", "Blue", 0, "DNS", 0, None, False),
]


def _report_rows(report):
    return sorted(
        (r.round_number, r.session_type, r.report_rank, r.Driver, r.Team, r.LapNumber,
         r.Position, r.Points, None if r.PersonalBest is None else r.PersonalBest // NS,
         r.IsFastestLap)
        for r in report.collect()
    )


def test_golden_reports(spark):
    report = round_report(C.clean_laps(golden_feed(spark)))
    assert _report_rows(report) == sorted(EXPECTED_REPORT)


def test_golden_standings_session_key(spark):
    report = round_report(C.clean_laps(golden_feed(spark)))
    drivers = S.driver_standings(report)
    got = {r.Driver: (r.Points, r.standing_rank) for r in drivers.collect()}
    assert got == {"BBB": (51, 1), "AAA": (43, 2), "EEE": (15, 3), "DDD": (7, 4), "CCC": (0, 5)}
    teams = {r.Team: r.Points for r in S.team_standings(drivers).collect()}
    assert teams == {"Red": 94, "Green": 15, "Blue": 7}


def test_golden_round_key_keeps_one_sprint_lap(spark):
    silver = C.clean_laps(golden_feed(spark), round_key=True)
    sprint = [r.row_order for r in silver.where("session_type = 'S'").collect()]
    assert sprint == [11]
    report = round_report(silver)
    rows = [r for r in report.collect() if r.session_type == "S"]
    assert [(r.Driver, r.Position, r.Points, r.PersonalBest // NS, r.IsFastestLap) for r in rows] == [
        ("DDD", "2", 7, 93, True)
    ]
    drivers = S.driver_standings(report)
    got = {r.Driver: (r.Points, r.standing_rank) for r in drivers.collect()}
    # Equal points have no countback: the lower car number ranks first.
    assert got == {"AAA": (43, 1), "BBB": (43, 2), "EEE": (15, 3), "DDD": (7, 4), "CCC": (0, 5)}
    teams = {r.Team: r.Points for r in S.team_standings(drivers).collect()}
    assert teams == {"Red": 86, "Green": 15, "Blue": 7}


def test_report_points_equal_standings_points(spark):
    report = round_report(C.clean_laps(golden_feed(spark)))
    total = report.groupBy().sum("Points").first()[0]
    drivers = S.driver_standings(report)
    assert drivers.groupBy().sum("Points").first()[0] == total
    with_team = drivers.where("Team IS NOT NULL").groupBy().sum("Points").first()[0]
    assert S.team_standings(drivers).groupBy().sum("Points").first()[0] == with_team
