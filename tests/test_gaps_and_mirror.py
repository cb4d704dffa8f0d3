"""Tests for filling fact gaps from feeds and database import, using hand-checked synthetic rows."""

import pytest

from lapledger.cli import main
from lapledger.plans.feeds.records import Feeds
from lapledger.plans.seasons.files import SeasonFiles
from lapledger.plans.seasons.gaps import SKIPPED_MEETINGS, fact_source, fill_gaps
from lapledger.plans.seasons.load import load
from lapledger.plans.seasons.store import SeasonStore
from tests.compare import collect_sorted_rows
from tests.tables import write_tables


def test_fill_gaps_adds_only_missing_meetings_and_is_idempotent(spark, tmp_path):
    tracks = ["Alpha", "Beta", "Beta Ring", "Uncoded", None]
    data_dir = write_tables(
        tmp_path,
        qualifying_lines=[],
        race_lines=[(5, 1, "Formula1_2030", "Alpha", "NC", "7", "Ada", "Red")],
        code_lines=[
            (1, "track", "A", "Alpha"),
            (2, "track", "B", "Beta"),
            (3, "track", "B", "Beta Ring"),
            (4, "track", "NAMELESS", None),
            (5, "driver", "AD", "Ada"),
            (6, "driver", "NAMELESS", None),
            (7, "constructor", "R", "Red"),
        ],
        feed_drivers=[(1, 1, 7, "Ada", "Blue"), (2, 1, 7, "Ada", "Red")],
        feed_meetings=[
            (n, 1, 2030 + n, 100 + n, None, name) for n, name in enumerate(tracks)
        ],
        feed_sessions=[
            (9, 100, 9, "Qualifying"),
            *[(n, 100 + n, n, "Race") for n in range(5)],
        ],
        feed_positions=[
            (20, 9, 7, 2),
            (21, 1, 8, 10),
            *[(n, n, 7, 3) for n in range(5)],
        ],
    )
    store = SeasonStore(spark, str(tmp_path / "store"))
    files = SeasonFiles.read(spark, data_dir)
    load(store, files)
    report_df = fill_gaps(store, Feeds.read(spark, data_dir), files.codes)
    files_before_rerun = sorted(store.facts().inputFiles())
    main(["fill", data_dir, store.root])

    facts_df = store.facts().withColumn("source", fact_source())
    assert collect_sorted_rows(
        facts_df.drop("file_name", "file_id", "season_id", "starting_grid")
    ) == [
        ("qualifying_results", 1, None, 2030, "A", "AD", "R", "2", "feeds"),
        ("race_results", 1, 5, 2030, "A", "AD", "R", "NC", "files"),
        ("race_results", 2, None, 2031, "B", "AD", "R", "3", "feeds"),
        ("race_results", 3, None, 2031, "B", "UNKNOWN", "UNKNOWN", "10", "feeds"),
    ]
    assert sorted(facts_df.inputFiles()) == files_before_rerun
    assert collect_sorted_rows(report_df) == [
        ("qualifying_results", 1, 1, 1),
        ("race_results", 1, 1, 2),
    ]
    skipped = collect_sorted_rows(store.table(SKIPPED_MEETINGS).read())
    assert skipped == [(1, 4, 103, "Uncoded"), (1, 5, 104, None)]


def build_race_fact_insert(fact_id, season="1", position="' é1 '"):
    values = f"{fact_id}, {season}, NULL, 'T', 'D', 'C', {position}, NULL"
    return f"INSERT INTO race_results VALUES ({values})"
