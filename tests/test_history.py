"""Tests for season file to archive conversion and the master table, on hand-checked seasons."""

from dataclasses import replace

import pytest
from lapledger.plans.reports.publish import build_all_reports
from lapledger.plans.results.bridge import bridge
from lapledger.plans.seasons.files import SeasonFiles
from tests.compare import collect_sorted_rows
from tests.examples import FILES
from tests.plans import explain_plan, written_plans
from tests.tables import write_files

SEASON = {
    "codes constructors.csv": FILES["codes constructors.csv"],
    "codes drivers.csv": FILES["codes drivers.csv"],
    "codes tracks.csv": "Unique Code,Track Name\nA,Alpha\nZ,Zeta",
    "Formula1_2030_qualifying.csv": (
        "Track,Position,Driver,Team\n"
        "Alpha,1,Bo,Blue\nAlpha,2,Cy,Blue\nZeta,1,Bo,Red Works\nZeta,3,Ada,Red Works\n"
    ),
    "Formula1_2030_race.csv": (
        "Track,Position,Driver,Team\n"
        "Zeta,1,Ada,Red Racing\nZeta,2,Bo,Red Works\nZeta,2,Cy,Blue\nZeta,5,Ada,Red Works\n"
        "Omega,1,Ada,Red Works\n"
        "Alpha,1,Cy,Blue\nAlpha,2,Zed,Blue\nAlpha,4,Bo,Blue\nAlpha,NC,Ada,Red Works\n"
    ),
}

REPORTS = {
    "list_constructors": (
        "constructor_id constructor_name",
        [(1, "Blue"), (2, "Red Works")],
    ),
    "driver_roster": (
        "driver_name team_name",
        [("Bo", "Blue"), ("Cy", "Blue"), ("Ada", "Red Works")],
    ),
    "list_tracks": ("track_id track_name", [(2, "Alpha"), (1, "Zeta")]),
    "race_calendar": ("race_id track_name", [(1, "Zeta"), (2, "Alpha")]),
    "track_position_changes": (
        "driver_name positions_gained",
        [("Bo", -1), ("Ada", 2)],
    ),
    "top_gainers": (
        "driver_name positions_gained",
        [("Ada", 2), ("Cy", 1), ("Bo", -1), ("Bo", -3)],
    ),
    "podium_counts": ("driver_name podium_count", [("Ada", 1), ("Bo", 1), ("Cy", 1)]),
    "driver_standings": (
        "driver_name total_points",
        [("Ada", 25), ("Cy", 25), ("Bo", 18), ("Bo", 12)],
    ),
    "constructor_standings": ("*", [("Red Works", 43), ("Blue", 37)]),
    "best_finish": (
        "driver_name best_finish",
        [("Ada", 1), ("Cy", 1), ("Bo", 2), ("Bo", 4)],
    ),
    "teammate_duels": ("*", [("Blue", "Bo", "Cy", 1, 0)]),
}


@pytest.fixture(scope="module")
def bridged(spark, tmp_path_factory):
    return bridge(
        SeasonFiles.from_csv(spark, write_files(tmp_path_factory.mktemp("csv"), SEASON))
    )


def test_all_reports_run_on_season_files(bridged):
    reports = build_all_reports(bridged.archive, track="Zeta")
    assert reports.keys() == REPORTS.keys()
    for name, (columns, expected) in REPORTS.items():
        assert reports[name].select(columns.split()).collect() == expected, name


def test_reports_ranked_rows_dropped_from_lists(bridged):
    assert collect_sorted_rows(
        bridged.dropped.select("reason", "track", "driver", "position")
    ) == [
        ("position_taken", "Zeta", "Cy", 2),
        ("repeated_entry", "Zeta", "Ada", 5),
        ("unknown_driver", "Alpha", "Zed", 2),
        ("unknown_track", "Omega", "Ada", 1),
    ]


def test_bridge_shuffles_once_by_entry_key_and_never_by_position(spark, tmp_path):
    files = SeasonFiles.from_csv(spark, write_files(tmp_path, SEASON))
    with written_plans() as plans:
        bridge(files)
    shuffles = [
        line
        for plan in plans
        for line in plan.splitlines()
        if "hashpartitioning" in line
    ]
    assert sum("track_code" in line and "driver_code" in line for line in shuffles) == 1
    assert not any("position" in line for line in shuffles)


def test_dropped_row_id_lookups_run_after_anti_join(spark, tmp_path):
    dropped_df = bridge(
        SeasonFiles.from_csv(spark, write_files(tmp_path, SEASON))
    ).dropped
    # Plans print the final operator first, so text before the anti join is downstream of it.
    downstream_plan, _ = explain_plan(dropped_df).split("LeftAnti")
    downstream_joins = [line for line in downstream_plan.splitlines() if "Join" in line]
    assert all(
        any(code in join for join in downstream_joins)
        for code in ("track_code", "driver_code")
    )
    assert collect_sorted_rows(dropped_df.select("reason", "driver")) == [
        ("position_taken", "Cy"),
        ("repeated_entry", "Ada"),
        ("unknown_driver", "Zed"),
        ("unknown_track", "Ada"),
    ]
