"""Tests for file analyses and quality checks on a synthetic season, with hand-computed values."""

import pytest

from lapledger.plans.quality import queries as quality
from lapledger.plans.results import queries as results
from tests.compare import collect_sorted_rows
from tests.tables import START, write_tables

# Columns: track, position, car number, driver, team and the Q1, Q2 and Q3 times.
QUALIFYING = """\
North,1,1,Ann,Red,1:21.000,1:20.500,1:20.000
North,2,2,Bob,Red,1:20.900,01:20.8,
North,3,3,Cy,Blue,1:22:400,DNF,
South,1,2,Bob,Red,1:10.000,,
South,2,1,Ann,Red,1:10.100,,
South,4,3,Cy,Blue,DNS,,
South,NC,3,Anne,Green,,,
"""
# Same first five columns, then grid, laps, time, points and fastest lap. Ann has two North rows.
RACE = """\
North,1,1,Ann,Red,3,50,1:30:00.000,26,Yes,1:25.000
North,2,3,Cy,Blue,2,50,+5.250,18,No,1:25.500
North,3,2,Bob,Red,6,49,+1 lap,,No,1:25.500
South,NC,1,Ann,Scarlet,2,10,DNF engine,0,No,1:15.000
South,NC,2,Bob,Scarlet,4,0,DNS,0,No,
North,1,1,Ann,Red,9,50,1:31:00.000,25,Yes,1:24.000
"""
CODES = {
    "driver": {"Ann": "ANN", "Bob": "BOB", "Cy": "CYD"},
    "constructor": {"Red": "RED", "Scarlet": "RED", "Blue": "BLU", "Green": ""},
    "track": {"North": "NOR", "South": "SOU"},
}


def parse_result_lines(text):
    return [
        (line_id, 1, "Formula1_2030.csv", *[field or None for field in line.split(",")])
        for line_id, line in enumerate(text.splitlines(), 1)
    ]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a query on the season and collects its rows without season_id."""
    codes = [(kind, code, name) for kind in CODES for name, code in CODES[kind].items()]
    updates = [(100, 1, 2), (100, 1, 1), (100, 2, 2), (100, 9, 0), (500, 1, 1)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("season"),
        qualifying_lines=parse_result_lines(QUALIFYING),
        race_lines=parse_result_lines(RACE),
        code_lines=[(line_id, *line) for line_id, line in enumerate(codes)],
        feed_drivers=[(1, 1, 1, "Ann"), (2, 1, 2, "Bob")],
        feed_meetings=[(1, 1, 2030, 10, 1, "North"), (2, 1, 2030, 11, 2, "South")],
        feed_sessions=[
            (1, 10, 100, "Race"),
            (2, 10, 101, "Practice"),
            (3, 99, 102, "Race"),
        ],
        feed_positions=[(seq, *update) for seq, update in enumerate(updates)],
    )
    return lambda query, **options: collect_sorted_rows(
        query(spark, data_dir, **options).drop("season_id")
    )


def test_meeting_entries_deduplicate_by_keeping_first_line(run):
    assert run(results.meeting_entries) == [
        ("NOR", "ANN", 2030, "RED", 1, 3, 1, "classified", 0, 2),
        ("NOR", "BOB", 2030, "RED", 2, 6, 3, "classified", -1, 3),
        ("NOR", "CYD", 2030, "BLU", 3, 2, 2, "classified", 1, 0),
        ("SOU", "ANN", 2030, "RED", 2, 2, None, "not_classified", None, None),
        ("SOU", "BOB", 2030, "RED", 1, 4, None, "not_classified", None, None),
        ("SOU", "CYD", 2030, "BLU", 4, None, None, "absent", None, None),
    ]


def test_grid_drop_recovery_requires_regaining_qualifying_position(run):
    assert run(results.grid_drop_recovery) == [
        ("ANN", 1, 2, 2, 1, 2.0),
        ("BOB", 2, 7, 4, 0, 3.0),
    ]


def test_renamed_team_retains_code_and_reliability_history(run):
    assert run(results.team_reliability) == [
        ("BLU", 1, 0, 0, 0, 0, 1),
        ("RED", 4, 2, 0, 0.5, 1, 2),
    ]
    assert run(results.constructor_name_history) == [
        ("BLU", "Blue", 3, 1, 2030, 2030, True),
        ("RED", "Red", 7, 1, 2030, 2030, True),
        ("RED", "Scarlet", 2, 1, 2030, 2030, False),
    ]


def test_qualifying_gaps_are_relative_to_fastest_lap_of_meeting(run):
    assert [row[-2:] for row in run(results.qualifying_lap_times)] == [
        (80_000, 0),
        (80_800, 800),
        (82_400, 2_400),
        (70_000, 0),
        (70_100, 100),
        (None, None),
        (None, None),
    ]


def test_finish_time_adds_gap_to_first_listed_winner_time(run):
    assert run(results.race_finish_times) == [
        (1, "winner", None, 0, 5_400_000),
        (2, "gap", None, 5_250, 5_405_250),
        (3, "lapped", 1, None, None),
        (4, "DNF", None, None, None),
        (5, "DNS", None, None, None),
        (6, "winner", None, 0, 5_460_000),
    ]


def test_teammates_are_compared_in_last_shared_segment(run):
    assert run(results.teammate_pace_gaps) == [
        ("Red", "Ann", "Bob", 2, 1, (-300 + 100) / 2)
    ]


def test_lap_records_deduplicate_drivers_and_break_ties_by_line_id(run):
    assert run(results.track_lap_records, places=2) == [
        ("North", 1, "Ann", 84_000, 6),
        ("North", 2, "Cy", 85_500, 2),
        ("South", 1, "Ann", 75_000, 4),
    ]


def test_file_checks_fail_on_duplicates_and_gaps_but_not_retirements(run):
    assert run(quality.result_file_checks) == [
        ("qualifying", "North", 3, 0, 0, 0, 0, 0, True),
        ("qualifying", "South", 4, 0, 1, 1, 0, 1, False),
        ("race", "North", 4, 1, 1, 0, 1, 0, False),
        ("race", "South", 2, 0, 0, 2, 0, 0, True),
    ]


def test_points_check_flags_bonus_as_mismatch_and_blank_as_unparseable(run):
    assert run(quality.awarded_points_check) == [
        ("Ann", 2, 25, 26, 0, 1, 1),
        ("Bob", 2, 15, 0, 1, 0, -15),
        ("Cy", 1, 18, 18, 0, 0, 0),
    ]


def test_unmapped_names_reports_blank_codes_and_unlisted_names(run):
    assert run(quality.unmapped_names) == [
        ("constructor", "Green", "blank_code", 1, 1),
        ("driver", "Anne", "not_listed", 1, 1),
    ]


def test_feed_reconciliation_uses_latest_update(run):
    assert run(quality.reconcile_feed_with_files) == [
        ("North", 1, 1, "1", "same"),
        ("North", 2, 2, "3", "different"),
        ("North", 3, None, "2", "file_only"),
        ("North", 9, 0, None, "feed_only"),
        ("South", 1, None, "NC", "file_only"),
        ("South", 2, None, "NC", "file_only"),
    ]


def test_feed_integrity_checks_count_each_violation_type(run):
    assert run(quality.feed_integrity_checks) == [
        ("meeting_without_sessions", 2, 1),
        ("session_without_meeting", 3, 1),
        ("session_without_updates", 3, 2),
        ("update_without_driver", 4, 1),
        ("update_without_position", 5, 1),
        ("update_without_session", 5, 1),
    ]


def test_download_audit_uses_latest_successful_attempt(spark, tmp_path):
    attempts = [
        ("drivers", 200, "[{}, {}]"),
        ("drivers", None, None),
        ("meetings", 200, "[{}]"),
        ("meetings", 200, "[{"),
        ("qualifying", 404, "Not found"),
        ("race", 200, "Track,Position\r\n,\r\n"),
    ]
    downloads = [
        (file_id, 1, kind, None, kind, status, START, body)
        for file_id, (kind, status, body) in enumerate(attempts, 1)
    ]
    audit = quality.download_audit(
        spark, write_tables(tmp_path, landed_files=downloads)
    )
    assert collect_sorted_rows(audit.drop("season_id", "request_key")) == [
        (2, "drivers", 2, 1, 1, "ok", 2),
        (4, "meetings", 2, 0, 4, "unreadable", None),
        (5, "qualifying", 1, 1, None, "missing", None),
        (6, "race", 1, 0, 6, "empty", 0),
    ]


def test_archive_integrity_checks_count_records_dropped_by_reports(spark, tmp_path):
    matched_json = '[{"driver_id":"1","constructor_id":1},null,null,{"driver_id":1}]'
    unmatched_json = '[{"driver_id":7,"constructor_id":7}]'
    data_dir = write_tables(
        tmp_path,
        archive_results=[
            (1, 1, "m", "north", "2030-03-01", 2030, matched_json, "[null]"),
            (1, 2, "m", "nowhere", "2030-03-01", 2030, unmatched_json, "[{"),
        ],
        archive_drivers=[(1, 1, "Ann")],
        archive_constructors=[(1, 1, "Red")],
        archive_tracks=[(1, 1, "North", "north")],
    )
    assert collect_sorted_rows(quality.archive_integrity_checks(spark, data_dir)) == [
        (1, 2, 1, 1, 3, 3, 2, 1, 2)
    ]


def test_alias_groups(spark, tmp_path):
    # Covers transitive aliases, a name equal to a code, blank values and another entity type.
    teams = [
        ("R", "Red"),
        ("R", "Scarlet"),
        ("S", "Scarlet"),
        ("S", "Sun"),
        ("R", "Red"),
    ]
    teams += [
        ("B", "R"),
        ("B", "red"),
        ("", "Sun"),
        ("", "Lone"),
        (None, "Lone"),
        ("S", None),
    ]
    lines = [(line_id, "constructor", *pair) for line_id, pair in enumerate(teams)]
    data_dir = write_tables(tmp_path, code_lines=[*lines, (99, "track", "R", "Red")])
    assert collect_sorted_rows(quality.alias_groups(spark, data_dir)) == [
        ("constructor", "R", "B", 2, 1),
        ("constructor", "Red", "R", 3, 2),
        ("constructor", "Scarlet", "R", 3, 2),
        ("constructor", "Sun", "R", 3, 2),
        ("constructor", "red", "B", 2, 1),
        ("track", "Red", "R", 1, 1),
    ]
