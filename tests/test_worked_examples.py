"""Tests for the analyses on synthetic seasons and sessions, with hand-computed expected values."""

import json
from datetime import timedelta

import pytest

from lapledger.plans.championship import queries as championship
from lapledger.plans.estimates import queries as estimates
from lapledger.plans.quality import queries as quality
from lapledger.plans.ratings import queries as ratings
from lapledger.plans.ratings.strengths import fit_strengths
from lapledger.plans.reports.queries import teammate_duels
from lapledger.plans.steps.building import new_archive_store
from lapledger.plans.timeline import queries as timeline
from tests.compare import collect_sorted_rows
from tests.tables import START, write_tables

DRIVER_TEAMS = {"A": "Red", "B": "Red", "C": "Blue", "D": "Blue"}


def stored_list(order):
    """Encode an order as JSON: letters are drivers (uppercase Red, lowercase Blue), dots nulls."""
    entries = [
        {"driver_id": ord(letter.upper()), "constructor_id": 1 + letter.islower()}
        for letter in order
    ]
    return json.dumps(
        [None if letter == "." else entry for letter, entry in zip(order, entries)]
    )


def write_seasons(folder, *seasons, **overrides):
    """Write one season per year from 2030, each a string of "[qualifying/]race" result orders."""
    results = [
        (season, race, f"m{race}", "c", f"{2030 + season}-0{race}", 2030 + season)
        + tuple(map(stored_list, orders.rpartition("/")[::2]))
        for season, races in enumerate(seasons)
        for race, orders in enumerate(races.split(), 1)
    ]
    season_ids = range(len(seasons))
    tables = {
        "archive_results": results,
        "archive_drivers": [
            (n, ord(name), name, DRIVER_TEAMS[name])
            for n in season_ids
            for name in DRIVER_TEAMS
        ],
        "archive_constructors": [
            (n, *team) for n in season_ids for team in ((1, "Red"), (2, "Blue"))
        ],
        "archive_tracks": [(n, 1, "Alpha", "c") for n in season_ids],
    }
    return write_tables(folder, **(tables | overrides))


def collect_columns(df, columns):
    return collect_sorted_rows(df.select(columns.split()))


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-5) for row in rows]


def test_countback_breaks_points_ties(spark, tmp_path):
    # All three score 25: A with a win, B and C with a third and a fifth place each.
    data_dir = write_seasons(tmp_path, "A.B.C .DC.B")
    standings = championship.season_rankings(spark, data_dir)
    assert collect_columns(standings, "driver_name total_points wins standing") == [
        ("A", 25, 1, 1),
        ("B", 25, 0, 2),
        ("C", 25, 0, 2),
        ("D", 18, 0, 4),
    ]
    rescored_df = championship.rescored_standings(spark, data_dir)
    assert collect_columns(rescored_df, "driver_id other_points places_moved") == [
        (65, 10, 0),
        (66, 6, -1),
        (67, 6, -1),
        (68, 6, 2),
    ]


def test_title_is_clinched_only_when_lead_exceeds_remaining_points(spark, tmp_path):
    data_dir = write_seasons(tmp_path, "ABC ACB A BC", "A A", "A B")
    assert collect_sorted_rows(championship.title_deciding_rounds(spark, data_dir)) == [
        (0, 4, 3, 65, 42),
        (1, 2, 2, 65, 50),
        (2, 2, None, None, None),
    ]
    standings = championship.championship_progression(spark, data_dir)
    driver_c_standings = standings.filter("season_id = 0 AND driver_id = 67")
    assert collect_columns(
        driver_c_standings, "round_no round_points total_points standing"
    ) == [
        (1, 15, 15, 3),
        (2, 18, 33, 2),
        (3, 0, 33, 2),
        (4, 18, 51, 3),
    ]


def test_career_statistics_span_seasons(spark, tmp_path):
    data_dir = write_seasons(tmp_path, "AB B.........A", ".aB .A")
    form = championship.driver_form(spark, data_dir).filter("driver_name = 'A'")
    assert collect_columns(
        form, "start_no previous_position form scoring_streak"
    ) == approx_rows((1, None, 1, 1), (2, 1, 6, 0), (3, 11, 14 / 3, 1), (4, 2, 4, 2))
    assert collect_sorted_rows(championship.driver_team_stints(spark, data_dir))[
        :3
    ] == [
        ("A", 1, "Red", 2, "2030-01", "2030-02", "2031-01"),
        ("A", 2, "Blue", 1, "2031-01", "2031-01", "2031-02"),
        ("A", 3, "Red", 1, "2031-02", "2031-02", None),
    ]
    matchups = collect_sorted_rows(championship.head_to_head(spark, data_dir))
    assert matchups == approx_rows(("A", "B", 3, 2, 1, (1 - 10 + 1) / 3, 2030, 2031))
    totals = championship.points_rollup(spark, data_dir).filter(
        "level IN ('all', 'career')"
    )
    assert collect_columns(totals, "driver_name entries wins total_points") == [
        (None, 7, 2, 119),
        ("A", 4, 1, 61),
        ("B", 3, 1, 58),
    ]


def test_position_transitions_and_circuit_predictability(spark, tmp_path):
    data_dir = write_seasons(tmp_path, "AB/AB AB/AB AB/AB ABC/BA")
    assert collect_sorted_rows(
        championship.position_transitions(spark, data_dir)
    ) == approx_rows(
        (1, 1, 3, 0.75, 0.75),
        (1, 2, 1, 0.25, 1),
        (2, 1, 1, 0.25, 0.25),
        (2, 2, 3, 0.75, 1),
    )
    circuits = collect_sorted_rows(championship.circuit_predictability(spark, data_dir))
    assert circuits == approx_rows(("c", 4, 8, 0.25, 0.5, 4, 0.75))


def test_elo_gain_is_larger_for_lower_rated_winner(spark, tmp_path):
    # Rated 16 points lower, B has a 47.699% win probability and gains 16 * 0.52301.
    data_dir = write_seasons(tmp_path, "AB C", "BA")
    assert collect_sorted_rows(
        ratings.driver_elo_ratings(spark, data_dir)
    ) == approx_rows(
        ("A", 2030, 1, 1508),
        ("A", 2031, 1, 1499.63185),
        ("B", 2030, 1, 1492),
        ("B", 2031, 1, 1500.36815),
    )


def test_pagerank_and_strength_for_single_matchup(spark, tmp_path):
    data_dir = write_seasons(tmp_path, "AB/AB")
    # Unbeaten A is a dangling node, so B gets half its score: b = 0.075 + 0.425 * (1 - b).
    pagerank = ratings.driver_prestige(spark, data_dir)
    assert collect_sorted_rows(pagerank) == approx_rows(("A", 37 / 57), ("B", 20 / 57))
    # Starting from equal strengths, one iteration gives (wins + 1) / (2 / 2 + 1 / 2).
    strengths = fit_strengths(teammate_duels(spark, data_dir), iterations=1)
    assert collect_sorted_rows(strengths) == approx_rows(
        ("A", 1, 1, 4 / 3), ("B", 1, 0, 2 / 3)
    )


def test_shortest_path_to_winner_follows_team_changes(spark, tmp_path):
    rosters = [
        (0, "A", "Red"),
        (0, "B", "Red"),
        (1, "B", "Blue"),
        (1, "C", "Blue"),
        (1, "D", "Red"),
    ]
    drivers = [(season, ord(name), name, team) for season, name, team in rosters]
    data_dir = write_seasons(tmp_path, "AB", ".C", archive_drivers=drivers)
    assert collect_sorted_rows(ratings.distance_to_a_winner(spark, data_dir)) == [
        ("A", 0, "A"),
        ("B", 1, "A"),
        ("C", 2, "A"),
        ("D", None, None),
    ]


def test_title_probabilities_use_only_first_half_of_season(spark, tmp_path):
    # A leads 43 to 40. B wins only if both remaining rounds resample round 2; C never wins.
    data_dir = write_seasons(tmp_path, "ACB BAC D D", "AB BA A A", "A")
    probabilities = collect_sorted_rows(estimates.title_chances(spark, data_dir))
    expected = [(0, 65, 43, 2, 0.75), (0, 66, 40, 2, 0.25), (0, 67, 33, 2, 0)]
    expected += [(1, 65, 43, 2, 0.5), (1, 66, 43, 2, 0.5)]
    assert probabilities == [pytest.approx(row, abs=0.04) for row in expected]
    assert probabilities[2][-1] == 0 and sum(
        row[-1] for row in probabilities
    ) == pytest.approx(2)


def test_forecast_has_no_data_leakage_from_second_half(spark, tmp_path):
    prior_seasons = ["ABCD BACD ABDC CABD", "DCBA DBCA ADCB DCAB"]
    second_halves = ["ABCD ABCD", "DC DC"]
    folders = [
        write_seasons(tmp_path / half, *prior_seasons, f"ABCD ACBD {half}")
        for half in second_halves
    ]
    forecast_a, forecast_b = (
        collect_sorted_rows(estimates.forecast_season_points(spark, folder))
        for folder in folders
    )
    assert len(forecast_a) == 4 and [row[3] for row in forecast_a] != [
        row[3] for row in forecast_b
    ]
    assert [row[4] for row in forecast_a] == pytest.approx(
        [row[4] for row in forecast_b]
    )


def test_malformed_list_is_reported_with_its_meeting(spark, tmp_path):
    # Simulate a truncated JSON array.
    results = [(1, 2, "m", "c", "2030", 2030, stored_list(".A"), '[{"driver_id":')]
    data_dir = write_tables(tmp_path, archive_results=results)
    entries = quality.unnest_ranked_lists(spark, data_dir, data_dir)
    assert collect_sorted_rows(entries) == [(1, 2, "qualifying", 2, 2030, 65, 1)]
    report = spark.read.parquet(f"{data_dir}/unreadable_lists")
    assert collect_sorted_rows(report) == [(1, 2, "m", "race", '[{"driver_id":')]


def test_recreating_tables_preserves_existing_rows(spark, tmp_path):
    store = str(tmp_path / "store")
    new_archive_store(spark, write_seasons(tmp_path / "first", "A A"), store)
    counts = new_archive_store(
        spark, write_seasons(tmp_path / "second", "A", "B"), store
    )
    assert [
        row[1:] for row in collect_sorted_rows(counts) if row[0] == "race_results"
    ] == [(0, 2), (1, 1)]


def at(seconds):
    return START + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def session_dir(tmp_path_factory):
    """Write a session where cars 1 and 2 swap twice and car 3's update at 30s arrives last."""
    updates = [
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (2, 1, 10),
        (1, 2, 11),
        (2, 1, 20),
        (1, 1, 40),
    ]
    updates += [(2, 2, 40), (3, 2, 70), (2, 3, 100), (3, 3, 30)]
    events = [
        (seq, 9, car, position, at(second))
        for seq, (car, position, second) in enumerate(updates)
    ]
    return write_tables(
        tmp_path_factory.mktemp("session"), feed_positions=events + events[3:5]
    )


def test_overtake_requires_position_swap_within_one_second(spark, session_dir):
    assert collect_sorted_rows(timeline.overtakes(spark, session_dir)) == [
        (9, 1, 1, 1, 1),
        (9, 2, 1, 1, 1),
    ]


def test_last_lead_interval_extends_to_session_end(spark, session_dir):
    assert collect_sorted_rows(timeline.time_in_lead(spark, session_dir)) == [
        (9, 1, 70_000_000, 2, True),
        (9, 2, 30_000_000, 1, False),
    ]


def test_position_stints_and_snapshots_for_single_driver(spark, session_dir):
    stints = timeline.position_stints(spark, session_dir).filter("driver_number = 2")
    assert [row[3:] for row in collect_sorted_rows(stints)] == [
        (2, at(0), at(10), 1),
        (1, at(10), at(40), 2),
        (2, at(40), at(100), 1),
        (3, at(100), None, 1),
    ]
    snapshots = timeline.running_order_snapshots(spark, session_dir).filter(
        "driver_number = 2"
    )
    expected = [(at(25), 1), (at(50), 2), (at(75), 2), (at(100), 3)]
    assert collect_columns(snapshots, "snapshot_at position") == expected


def test_audit_flags_late_update_conflicting_with_final_position(spark, session_dir):
    assert collect_sorted_rows(timeline.late_update_audit(spark, session_dir)) == [
        (9, 11, 1, 70_000_000, 1)
    ]
