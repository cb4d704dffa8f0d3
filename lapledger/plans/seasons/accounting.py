"""Reconcile the input row counts of a season load against the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    format_string,
    lit,
    zeroifnull,
)

from lapledger.functions.cells import is_blank
from lapledger.operators.keyed import union_by_name
from lapledger.plans.seasons.codes import get_code_pairs_by_file, validate_pairs
from lapledger.plans.seasons.store import SeasonStore
from lapledger.schemas import (
    QUALIFYING_RAW_COLUMNS,
    QUALIFYING_RESULTS,
    RACE_RAW_COLUMNS,
    RACE_RESULTS,
)

_COUNT_COLUMNS = ("blank_rows", "attempted", "stored", "rejected", "ignored")


def reconcile_load_counts(
    store: SeasonStore,
    qualifying_lines: DataFrame,
    race_lines: DataFrame,
    codes: DataFrame,
) -> DataFrame:
    """Count one load's blank, attempted, stored, rejected and ignored rows per table and source.

    Stored and rejected counts come from the output tables, the others from the input. The query
    fails unless attempted equals stored + rejected + ignored.
    """
    pairs = get_code_pairs_by_file(codes)
    one = lit(1)

    def select_line_counts(
        lines: DataFrame, table: str, raw_columns: tuple[str, ...]
    ) -> DataFrame:
        blank_flag = is_blank(raw_columns).cast("int")
        return _select_count_columns(
            lines,
            lit(table),
            "file_name",
            blank_rows=blank_flag,
            attempted=1 - blank_flag,
        )

    def select_code_counts(rows: DataFrame, **metrics: Column) -> DataFrame:
        return _select_count_columns(rows, concat("kind", lit("s")), "kind", **metrics)

    names_per_code = validate_pairs(pairs).accepted.groupBy("kind", "code").count()
    counts = union_by_name(
        [
            select_line_counts(
                qualifying_lines, QUALIFYING_RESULTS.name, QUALIFYING_RAW_COLUMNS
            ),
            select_line_counts(race_lines, RACE_RESULTS.name, RACE_RAW_COLUMNS),
            select_code_counts(pairs, attempted=one),
            select_code_counts(names_per_code, ignored=col("count") - 1),
            select_code_counts(store.dimensions(), stored=one),
            _select_count_columns(
                store.facts(), col("fact_table"), "file_name", stored=one
            ),
            _select_count_columns(
                store.rejections(), col("target_table"), "source", rejected=one
            ),
        ]
    )
    totals = counts.groupBy("target_table", "source").agg(
        *[zeroifnull(F.sum(column)).alias(column) for column in _COUNT_COLUMNS]
    )
    is_reconciled = col("attempted") == col("stored") + col("rejected") + col("ignored")
    error_message = format_string(
        "rows of %s from %s are unaccounted for", "target_table", "source"
    )
    return totals.filter(assert_true(is_reconciled, error_message).isNull())


def _select_count_columns(
    rows: DataFrame, table: Column, source: str, **metrics: Column
) -> DataFrame:
    count_columns = [
        metric.cast("long").alias(name) for name, metric in metrics.items()
    ]
    return rows.select(
        table.alias("target_table"), col(source).alias("source"), *count_columns
    )
