"""Tests for crash recovery that inject a failure at each filesystem move in turn."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest

from lapledger.filesystem import FileSystem
from lapledger.plans.seasons.backfill import backfill
from lapledger.plans.seasons.files import SeasonFiles
from lapledger.plans.seasons.load import load
from lapledger.plans.seasons.store import SeasonStore
from lapledger.schemas import TableSpec
from lapledger.sinks.parquet import ParquetTable
from tests.compare import collect_sorted_rows
from tests.examples import FILES
from tests.tables import write_files

LAPS = TableSpec("laps", "id bigint, year int", partition_by=("year",))


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def crash_at(monkeypatch):
    """Provide a function that fails move N (0-based) under a path and returns its move counter."""
    crash_points, original_move = {}, FileSystem.move

    def failing_move(fs, source, target):
        for directory, (move_counter, crash_index, on_crash) in list(
            crash_points.items()
        ):
            if source.startswith(f"{directory}/") and next(move_counter) == crash_index:
                on_crash(source, target)
                raise SimulatedCrash(source)
        original_move(fs, source, target)

    def schedule_crash(directory, crash_index, on_crash=lambda source, target: None):
        crash_points[directory] = (move_counter := count(), crash_index, on_crash)
        return move_counter

    monkeypatch.setattr(FileSystem, "move", failing_move)
    return schedule_crash


def copied_but_not_removed(source, target):
    """Simulate an interrupted object store move by copying the source without deleting it."""
    try:
        shutil.copytree(source, target)
    except NotADirectoryError:
        shutil.copy(source, target)


def laps(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", "2030 + id % 2 AS year"
    )


def test_backfill_rerun_after_crash_at_any_move_matches_clean_run(
    spark, crash_at, tmp_path
):
    files = SeasonFiles.from_csv(spark, write_files(tmp_path / "csv", FILES))
    load(SeasonStore(spark, str(tmp_path / "loaded")), files)
    aliases_df = spark.sql("SELECT 'driver' AS kind, 'Zed' AS name, 'Z' AS code")

    def run_backfill(crash_index):
        root = str(
            shutil.copytree(tmp_path / "loaded", tmp_path / f"crash at {crash_index}")
        )
        store = SeasonStore(spark, root)
        move_counter = crash_at(root, crash_index)
        if crash_index is not None:
            with pytest.raises(SimulatedCrash):
                backfill(store, files, aliases_df)
        report_df = backfill(store, files, aliases_df)
        return (
            collect_sorted_rows(store.facts()),
            collect_sorted_rows(report_df),
            next(move_counter),
        )

    facts, report, num_moves = run_backfill(None)
    assert len(facts) == 6 and num_moves >= 2
    with ThreadPoolExecutor(num_moves) as pool:
        assert [result[:2] for result in pool.map(run_backfill, range(num_moves))] == [
            (facts, report)
        ] * num_moves


@pytest.mark.parametrize("fatal", range(4))
def test_replace_partition_recovers_from_partial_move(spark, crash_at, tmp_path, fatal):
    table = ParquetTable(spark, str(tmp_path), LAPS)
    table.append(laps(spark, 0, 4))
    crash_at(tmp_path, fatal, copied_but_not_removed)
    with pytest.raises(SimulatedCrash):
        table.replace_partition(2030, laps(spark, 10, 12))
    assert collect_sorted_rows(table.read()) == [(1, 2031), (3, 2031), (10, 2030)]


@pytest.mark.parametrize("fatal", range(4))
def test_append_whole_is_atomic(spark, crash_at, tmp_path, fatal):
    table = ParquetTable(spark, str(tmp_path), LAPS)
    table.append(laps(spark, 0, 2))
    crash_at(tmp_path, fatal)
    with pytest.raises(SimulatedCrash):
        table.append_whole(laps(spark, 2, 6))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(laps(spark, 0, 6))
