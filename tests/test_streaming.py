"""Tests for streaming jobs across micro-batches: corrections, late data, crashes and restarts."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from lapledger.schemas import INPUT_SCHEMAS
from lapledger.sinks.versioned import VersionedTable
from lapledger.streaming import arrivals, ingest, monitors
from tests.compare import collect_sorted_rows
from tests.plans import explain_plan
from tests.tables import START, write_tables

STATIC_TABLES = {
    "code_lines": [(1, "driver", "AD", "Ada")],
    "feed_drivers": [(1, 1, 7, "Ada", "Red"), (2, 1, 9, "Cy", "Blue")],
    "feed_meetings": [(1, 1, 2030, 100)],
    "feed_sessions": [(1, 100, 2, "Qualifying"), (2, 100, 3, "Race")],
}


@pytest.fixture
def open_job(spark, tmp_path):
    """Return a factory for (job, run_batch); run_batch runs a batch and returns the job's rows."""
    data_dir = write_tables(tmp_path, **STATIC_TABLES)
    batch_ids = count()

    def create_job(job_type):
        job = job_type.open(spark, str(tmp_path / "job"), data_dir)

        def run_batch(*rows):
            if rows:
                write_tables(
                    tmp_path / "inbox" / str(next(batch_ids)), **{job.input_name: rows}
                )
            job.start(str(tmp_path / "inbox"), available_now=True).awaitTermination()
            return collect_sorted_rows(job.read())

        return job, run_batch

    return create_job


def at(minutes):
    return START + timedelta(minutes=minutes)


def test_late_update_merges_bursts_after_crash_recovery(open_job, monkeypatch):
    job, run_batch = open_job(monitors.FeedBurstMonitor)
    first = (1, 3, 7, 1, at(0))
    last = (2, 3, 7, 1, at(20))
    middle = (3, 3, 7, 1, at(10))
    assert run_batch(first, last) == [(3, at(0), at(0), 1), (3, at(20), at(20), 1)]

    # Crash after the batch is recorded as seen, but before the bursts are written.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "changes", None)
        run_batch(middle, last)
    assert run_batch() == [(3, at(0), at(20), 3)]


def test_replaying_committed_batch_after_crash_is_idempotent(open_job, monkeypatch):
    job, run_batch = open_job(ingest.RaceLineIngest)
    original_commit = VersionedTable.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("made-up crash")

    valid_row = (1, 1, "Formula1_2030.csv", "Alpha", "1", "7", "Ada", "Red", "2")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        run_batch(valid_row, (2, *valid_row[1:-1], "PL"))
    assert run_batch() == [(1, 1, 2030, "UNKNOWN", "AD", "UNKNOWN", "1", 2)]
    rejected_df = job.table(job.rejected).read().select("line_id", "reason")
    assert collect_sorted_rows(rejected_df) == [(2, "bad_starting_grid")]


def test_job_fails_when_table_is_ahead_of_checkpoint(open_job):
    job, run_batch = open_job(ingest.CleanUpdateIngest)
    job.table(job.result).commit(5, job.read())
    with pytest.raises(StreamingQueryException, match="ahead of the saved progress"):
        run_batch((1, 3, 7, 1, at(0)))


def test_only_newer_valid_response_replaces_rows(open_job):
    job, run_batch = open_job(ingest.ResponseIngest)

    def make_download(file_id, body, status=200):
        return file_id, 1, "position", "3", "position_3.json", status, START, body

    expected = [(1, "3", 1, 2, 7, None)]
    assert run_batch(make_download(2, '[{"driver_number":7}]')) == expected
    # Simulate a truncated body, a failed download and a stale response.
    assert (
        run_batch(
            make_download(8, "[{"),
            make_download(9, "[]", 500),
            make_download(1, "[{},{}]"),
        )
        == expected
    )
    assert run_batch(make_download(5, "[]")) == []
    assert run_batch(make_download(4, "[{}]")) == []
    rejected_df = job.table(job.rejected).read().select("file_id", "reason")
    assert collect_sorted_rows(rejected_df) == [(8, "unreadable"), (9, "failed")]


def test_drops_duplicate_updates_and_quarantines_invalid_ones(open_job):
    job, run_batch = open_job(ingest.CleanUpdateIngest)
    assert run_batch((1, 3, 7, 1, at(0)), (2, 3, 7, 0, at(0))) == [(3, 7, at(0), 1)]
    assert run_batch((3, 3, 7, 1, at(0)), (4, 3, 7, 2, at(0))) == [
        (3, 7, at(0), 1),
        (3, 7, at(0), 2),
    ]
    assert collect_sorted_rows(
        job.table(job.rejected).read().select("seq", "reason")
    ) == [(2, "bad_position")]


def test_update_rate_deduplication_and_windowing_each_shuffle_once(spark, open_job):
    job, run_batch = open_job(monitors.UpdateRateMonitor)
    seen_row = (1, 3, 7, 1, at(0))
    other_row = (2, 4, 7, 1, at(1))
    late_row = (3, 3, 9, 0, at(6))
    run_batch(seen_row, other_row)

    batch = spark.createDataFrame(
        [seen_row, late_row, late_row], INPUT_SCHEMAS[job.input_name]
    )
    stored_df = job.table(job.result).read()
    assert (
        explain_plan(job.changes(batch, lambda near: stored_df)).count("Exchange") == 1
    )
    new_df = arrivals.deduplicate_batch_by_seq(batch, job.table(job.seen), 1)
    assert explain_plan(new_df).count("Exchange") == 1
    assert collect_sorted_rows(new_df) == [late_row]
    assert collect_sorted_rows(
        job.changes(new_df, lambda near: stored_df).select(job.read().columns)
    ) == [
        (3, at(0), 2, 2, 1),
        (3, at(5), 1, 1, 1),
    ]
