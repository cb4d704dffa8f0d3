"""Tests for incident detection. Each synthetic session contains at most one incident."""

from datetime import timedelta

from pyspark.sql.functions import col, make_dt_interval, median, unix_seconds, when

from lapledger.plans.feeds.records import Feeds
from lapledger.plans.feeds.sql import CHOSEN_SESSIONS
from lapledger.plans.timeline.incidents import find_incidents
from lapledger.plans.timeline.queries import detect_race_incidents
from tests.compare import as_tuples, collect_sorted_rows, run_sql
from tests.tables import START, write_tables

GRID = [(0, car, car) for car in range(1, 9)]


def make_lead_changes(first_minute, last_minute):
    """Return position updates in which cars 1 and 2 swap the lead every minute."""
    return [
        (60 * minute, car, 1 + (car + minute + 1) % 2)
        for minute in range(first_minute, last_minute + 1)
        for car in (1, 2)
    ]


def make_position_losses(start_second):
    """Return position updates in which car 3 is overtaken by every car behind it."""
    return [
        update
        for car in range(4, 9)
        for update in ((start_second + car, car, car - 1), (start_second + car, 3, car))
    ]


SESSIONS = {
    "calm Race": GRID + make_lead_changes(1, 40),
    "retirement Race": GRID
    + make_lead_changes(1, 20)
    + make_position_losses(1_200)
    + make_lead_changes(21, 40),
    "slow Qualifying": GRID
    + make_lead_changes(1, 20)
    + make_position_losses(1_200)
    + make_lead_changes(21, 40),
    "recovery Race": GRID
    + make_lead_changes(1, 20)
    + make_position_losses(1_200)
    + [(1_250, 3, 7), (1_250, 8, 8)],
    "stoppage Race": GRID + make_lead_changes(1, 20) + make_lead_changes(51, 70),
    "outage Race": GRID
    + make_lead_changes(1, 20)
    + [(3_060, 8, 4), (3_060, 4, 8)]
    + make_lead_changes(51, 70),
    "corrupt Race": GRID
    + make_lead_changes(1, 20)
    + [(1_230, 5, None)] * 8
    + make_lead_changes(21, 40),
    "late Race": GRID
    + make_lead_changes(1, 20)
    + make_lead_changes(23, 40)
    + [(1_270, car, car) for car in range(4, 9)],
    "mostly late Race": GRID
    + make_lead_changes(1, 40)
    + [(1_270, car, car) for car in range(4, 9)] * 4,
}


def test_classifies_each_incident_type(spark, tmp_path):
    position_log = [
        (key, car, position, START + timedelta(seconds=second))
        for key, updates in enumerate(SESSIONS.values())
        for second, car, position in updates
    ]
    data_dir = write_tables(
        tmp_path,
        feed_positions=[(seq, *update) for seq, update in enumerate(position_log)] * 2,
        feed_sessions=[(key, 1, key, name) for key, name in enumerate(SESSIONS)],
    )
    incidents_df = detect_race_incidents(spark, data_dir)
    assert collect_sorted_rows(
        incidents_df.drop("session_key", "started_at", "ended_at")
    ) == [
        ("corrupt Race", "corrupt_data", "feed", None, 8),
        ("late Race", "late_data", "feed", None, 5),
        ("mostly late Race", "late_data", "feed", None, 20),
        ("outage Race", "outage", "feed", None, 1_860),
        ("retirement Race", "retirement", "track", 3, 5),
        ("stoppage Race", "stoppage", "track", None, 1_860),
    ]


def test_retirement_precision_and_recall_against_race_files(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ground_truth_sql = f"""
    SELECT session_key, TRY_CAST(car_no AS BIGINT), bool_or(position = 'NC')
    FROM feed_meetings m JOIN ({CHOSEN_SESSIONS}) USING (meeting_key)
    JOIN race_lines l ON l.season_id = m.season_id AND track = circuit_short_name
    WHERE wanted = 'Race' AND session_name = 'Race' GROUP BY ALL"""
    retired_by_car = {
        row[:2]: row[2] for row in as_tuples(run_sql(data_dir, ground_truth_sql))
    }
    retirements_df = detect_race_incidents(spark, data_dir).filter(
        "incident = 'retirement'"
    )
    detected_cars = collect_sorted_rows(
        retirements_df.select("session_key", "driver_number")
    )
    actual_labels = [
        retired_by_car[car] for car in detected_cars if car in retired_by_car
    ]
    assert sum(actual_labels) / len(actual_labels) > 0.77
    assert sum(actual_labels) / sum(map(bool, retired_by_car.values())) > 0.66


def test_distinguishes_feed_outage_from_race_stoppage(spark, data_root):
    feeds = Feeds.read(spark, f"{data_root}/sf0.001")
    race_sessions_df = feeds.sessions.filter("session_name = 'Race'")
    race_positions_df = feeds.positions.join(race_sessions_df, "session_key", "semi")
    epoch_seconds = unix_seconds("recorded_at")
    medians_df = race_positions_df.groupBy("session_key").agg(
        median(epoch_seconds).alias("middle")
    )
    offset_seconds = epoch_seconds - col("middle")
    log_df = race_positions_df.join(medians_df, "session_key")

    # Inject the same 30-minute gap two ways: drop the updates (outage) or delay them (stoppage).
    delay = make_dt_interval(mins=when(offset_seconds >= 0, 30).otherwise(0))
    scenarios = {
        "outage": log_df.filter(~offset_seconds.between(0, 1_800)),
        "stoppage": log_df.withColumn("recorded_at", col("recorded_at") + delay),
    }
    for kind, updates_df in scenarios.items():
        incidents_df = find_incidents(updates_df.drop("middle"), feeds.sessions).join(
            medians_df, "session_key"
        )
        gap_incidents_df = incidents_df.filter(
            "incident IN ('outage', 'stoppage') "
            "AND middle + 900 BETWEEN unix_seconds(started_at) AND unix_seconds(ended_at)"
        )
        kinds = [row.incident for row in gap_incidents_df.collect()]
        assert len(kinds) >= 10 and kinds.count(kind) >= 0.8 * len(kinds), (kind, kinds)
