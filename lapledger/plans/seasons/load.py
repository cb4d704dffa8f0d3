"""Load season files into the store."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, greatest

from lapledger.functions.cells import extract_file_year
from lapledger.operators.ordered import row_number, ordered_scan
from lapledger.plans.seasons.codes import (
    dimension,
    get_code_pairs_by_file,
    build_pair_checks,
    validate_pairs,
)
from lapledger.plans.seasons.files import SeasonFiles
from lapledger.plans.seasons.store import REJECTED_CODES, REJECTED_LINES, SeasonStore
from lapledger.runtime import checkpoint, run_with_metrics, run_concurrently
from lapledger.schemas import DIMENSIONS, QUALIFYING_RESULTS, RACE_RESULTS, TableSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts by load outcome for one table. A row is ignored if its key already exists."""

    stored: int
    rejected: int = 0
    ignored: int = 0

    @property
    def attempted(self) -> int:
        return self.stored + self.rejected + self.ignored


def load(store: SeasonStore, files: SeasonFiles) -> dict[str, LoadCounts]:
    """Append facts, insert new codes and quarantine invalid rows. Return the counts per table.

    Not idempotent: reloading the same files appends their facts again with new ids. Use
    `replace_year` or `resume_load` to avoid duplicates.
    """
    store.create()
    fact_counts, dimension_counts = run_concurrently(
        store.spark,
        partial(load_facts, store, files),
        partial(load_dimensions, store, files.codes),
    )
    return fact_counts | dimension_counts


def load_facts(store: SeasonStore, files: SeasonFiles) -> dict[str, LoadCounts]:
    """Append every accepted line to its fact table, continuing the table's id sequence."""

    def append_facts(spec: TableSpec) -> int:
        numbered = with_ids(files.lines(spec).accepted, store.last_id(spec))
        return store.table(spec).append(files.coded(numbered))

    return _write_facts(store, append_facts, files.lines(RACE_RESULTS).rejected)


def replace_year(
    store: SeasonStore, files: SeasonFiles, year: int
) -> dict[str, LoadCounts]:
    """Overwrite one year's fact partitions, assigning new ids. Other years are unchanged."""

    def overwrite_partition(spec: TableSpec) -> int:
        lines = files.lines(spec).accepted.filter(col("year") == year)
        numbered = with_ids(lines, store.last_id(spec))
        return store.table(spec).replace_partition(year, files.coded(numbered))

    rejected = files.lines(RACE_RESULTS).rejected.filter(
        extract_file_year("file_name") == year
    )
    return _write_facts(store, overwrite_partition, rejected)


def load_dimensions(store: SeasonStore, codes: DataFrame) -> dict[str, LoadCounts]:
    """Insert new codes into the dimensions. Existing rows are never updated or deleted."""

    def build_count_metric(kind: str) -> Column:
        is_kind = col("kind") == kind
        is_invalid = greatest(*build_pair_checks().values())
        return array(count_if(is_kind), count_if(is_kind & is_invalid))

    metric_exprs = {kind: build_count_metric(kind) for kind in DIMENSIONS}
    pairs, metrics = run_with_metrics(
        checkpoint, get_code_pairs_by_file(codes), **metric_exprs
    )

    def insert_codes(kind: str) -> LoadCounts:
        attempted, rejected = metrics[kind]
        stored = store.table(DIMENSIONS[kind]).insert_new(dimension(pairs, kind))
        return LoadCounts(stored, rejected, ignored=attempted - stored - rejected)

    inserts = [partial(insert_codes, kind) for kind in DIMENSIONS]
    *results, _ = run_concurrently(
        store.spark, *inserts, partial(quarantine_pairs, store, pairs)
    )
    return _log_counts(
        {spec.name: counts for spec, counts in zip(DIMENSIONS.values(), results)}
    )


def with_ids(lines: DataFrame, last_id: int) -> DataFrame:
    """Add a gapless `id` in load order, starting after `last_id`, without a global sort."""
    numbered = ordered_scan(lines, [], ["file_id", "line_id"], id=row_number())
    return numbered.withColumn("id", col("id") + last_id)


def quarantine_lines(store: SeasonStore, rejected: DataFrame) -> int:
    """Idempotently quarantine rejected race lines with all their columns; return their count."""
    store.table(REJECTED_LINES).insert_new(rejected)
    return rejected.count()


def quarantine_pairs(store: SeasonStore, pairs: DataFrame) -> None:
    """Idempotently quarantine the rejected name-code pairs from the code files."""
    store.table(REJECTED_CODES).insert_new(validate_pairs(pairs).rejected)


def _log_counts(counts_by_table: Mapping[str, LoadCounts]) -> dict[str, LoadCounts]:
    """Log and return the load counts for each table."""
    for table, counts in counts_by_table.items():
        logger.info(
            "%s: %d attempted, %d stored, %d rejected, %d ignored",
            table,
            counts.attempted,
            counts.stored,
            counts.rejected,
            counts.ignored,
        )
    return dict(counts_by_table)


def _write_facts(
    store: SeasonStore, write: Callable[[TableSpec], int], rejected: DataFrame
) -> dict[str, LoadCounts]:
    qualifying_count, race_count, rejected_count = run_concurrently(
        store.spark,
        partial(write, QUALIFYING_RESULTS),
        partial(write, RACE_RESULTS),
        partial(quarantine_lines, store, rejected),
    )
    return _log_counts(
        {
            QUALIFYING_RESULTS.name: LoadCounts(qualifying_count),
            RACE_RESULTS.name: LoadCounts(race_count, rejected_count),
        }
    )
