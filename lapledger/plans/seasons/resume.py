"""A season load that can be resumed after an interruption at any point.

Files are loaded in batches. Each batch is recorded with its id offset before any of its facts are
written, and its files are marked as finished afterwards. Retrying an interrupted batch therefore
assigns the same id to every line, and only rows whose ids are missing are written.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx

from lapledger.operators.keyed import union_by_name
from lapledger.plans.seasons.files import SeasonFiles
from lapledger.plans.seasons.load import load_dimensions, quarantine_lines, with_ids
from lapledger.plans.seasons.store import SeasonStore
from lapledger.runtime import run_concurrently
from lapledger.schemas import FACT_TABLES, RACE_RESULTS, TableSpec

_FILE_KEY = ["fact_table", "season_id", "file_name"]
_FILE_SCHEMA = "fact_table string, season_id bigint, file_name string"

STARTED_FILES = TableSpec("started_files", f"{_FILE_SCHEMA}, last_id bigint")
FINISHED_FILES = TableSpec("finished_files", _FILE_SCHEMA, key=tuple(_FILE_KEY))


def resume_load(store: SeasonStore, files: SeasonFiles, share: float = 1.0) -> None:
    """Finish any interrupted batch, then load the files that no previous run has loaded.

    A `share` below 1 loads roughly that fraction of the pending files, so a large load can be split
    into shorter runs. The dimensions and quarantine tables are written only by the final run.
    """
    store.create()
    finish_batch(store, files)
    tasks = [partial(_load_batch, store, files, share)]
    if share >= 1:
        tasks.append(partial(load_dimensions, store, files.codes))
        tasks.append(
            partial(quarantine_lines, store, files.lines(RACE_RESULTS).rejected)
        )
    run_concurrently(store.spark, *tasks)


def _load_batch(store: SeasonStore, files: SeasonFiles, share: float) -> None:
    if start_batch(store, files, share):
        finish_batch(store, files)


def start_batch(store: SeasonStore, files: SeasonFiles, share: float) -> int:
    """Mark the next batch's files as started and return the file count."""

    def list_files(spec: TableSpec) -> DataFrame:
        batch_columns = {
            "fact_table": lit(spec.name),
            "last_id": lit(store.last_id(spec)),
        }
        return (
            files.lines(spec)
            .accepted.withColumns(batch_columns)
            .select(STARTED_FILES.columns)
        )

    started = store.table(STARTED_FILES)
    input_files = union_by_name(
        run_concurrently(
            store.spark, *[partial(list_files, spec) for spec in FACT_TABLES]
        )
    )
    pending = input_files.distinct().join(started.read(), _FILE_KEY, "left_anti")
    if share < 1:
        key_hash = F.hash(*_FILE_KEY)
        (hash_threshold,) = pending.agg(percentile_approx(key_hash, share)).first()
        pending = pending.filter(key_hash <= lit(hash_threshold))
    return started.append(pending)


def finish_batch(store: SeasonStore, files: SeasonFiles) -> None:
    """Write the missing rows of the in-progress batch and mark its files as finished."""
    started = store.table(STARTED_FILES).read()
    finished = store.table(FINISHED_FILES)
    unfinished = started.join(finished.read(), _FILE_KEY, "left_anti")
    last_ids = dict(unfinished.groupBy("fact_table").agg(F.max("last_id")).collect())
    if not last_ids:
        return

    def append_missing_facts(spec: TableSpec) -> None:
        last_id = last_ids[spec.name]
        table = store.table(spec)
        batch = started.filter(
            (col("fact_table") == spec.name) & (col("last_id") == last_id)
        )
        lines = files.lines(spec).accepted.join(
            batch, ["season_id", "file_name"], "left_semi"
        )
        written = table.read().filter(col("id") > last_id)
        table.append(
            files.coded(with_ids(lines, last_id).join(written, "id", "left_anti"))
        )

    specs = [spec for spec in FACT_TABLES if spec.name in last_ids]
    run_concurrently(
        store.spark, *[partial(append_missing_facts, spec) for spec in specs]
    )
    finished.append(unfinished)
