"""Order-dependent columns over groups of any size.

A window function sends each entire group to one task. That fails for a 24-hour race that holds a
third of the position log, and for sequential ids across an entire table. `ordered_scan` gives the
same results without that limit:

1. Sample rows by hash to use as slice boundaries. Large groups get many and small groups none,
   regardless of how their order values are distributed.
2. Evaluate the window within each slice between two boundaries.
3. Use one summary row per slice to propagate state to the group's other slices.

Groups without boundaries need a single shuffle, like a plain window. Boundaries and summaries are
both bounded by `MAX_BOUNDARIES`, so they are broadcast. The result does not depend on which
boundaries are chosen.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    reverse,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lapledger.operators.keyed import join_null_safe, union_by_name
from lapledger.runtime import checkpoint, run_with_metrics, get_slice_rows, spread

MAX_BOUNDARIES = 65_535


@dataclass(frozen=True)
class ScanColumn:
    """An order-dependent column, defined by four functions.

    `local` computes it within a slice. `summary` aggregates a slice, given the local value and the
    row's sort key. `carry` is a window function over a group's summaries. `merge` combines the
    local value with the carry, which is null for a group that was not split.
    """

    local: Callable[[WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def ordered_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    drop_copies: bool = False,
    rows_per_slice: int | None = None,
    **columns: ScanColumn,
) -> DataFrame:
    """Add `columns`, each computed per group of `keys` in ascending `order`.

    `order` must be unique within a group, except that `drop_copies` allows and deduplicates
    identical rows. Without keys, the whole table is one group. Boundaries are sampled eagerly and
    `rows` is read several times, so stage it first if it is expensive to compute.
    `rows_per_slice` overrides the session setting.
    """
    return union_by_name(
        ordered_scan_parts(rows, keys, order, drop_copies, rows_per_slice, **columns)
    )


def ordered_scan_parts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    drop_copies: bool = False,
    rows_per_slice: int | None = None,
    **columns: ScanColumn,
) -> list[DataFrame]:
    """Return the result of `ordered_scan` as separate DataFrames for unsliced and sliced groups.

    Unsliced groups are still partitioned by `keys`, so aggregating them needs no further shuffle.
    """
    rows_per_slice = rows_per_slice or get_slice_rows(rows.sparkSession)
    boundaries = _sample_boundaries(rows, keys, order, drop_copies, rows_per_slice)
    if drop_copies and boundaries.hit_copies:
        # Boundaries cannot split duplicates. There are many, so deduplicate on the map side first.
        return ordered_scan_parts(
            rows.distinct(), keys, order, False, rows_per_slice, **columns
        )

    def apply_windows(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        df = spread(df, boundaries.estimated_rows, *partition_cols)
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        if drop_copies:
            is_duplicate = reduce(
                and_, [lag(name).over(window) == col(name) for name in order]
            )
            df = df.withColumn("_is_copy", is_duplicate).filter("_is_copy IS NOT TRUE")
        return df.withColumns(
            {name: column.local(window) for name, column in columns.items()}
        )

    def scan_unsliced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        null_carries = {f"_carry_{name}": lit(None) for name in columns}
        return merge_carries(
            apply_windows(df, partition_cols).withColumns(null_carries)
        )

    def scan_sliced(df: DataFrame) -> DataFrame:
        sliced = _assign_slices(df, order, boundaries.most).select(
            *rows.columns, "_slice"
        )
        return merge_carries(
            _with_carries(
                apply_windows(sliced, [*keys, "_slice"]), keys, order, columns
            )
        )

    def merge_carries(df: DataFrame) -> DataFrame:
        merged = [
            column.merge(col(name), col(f"_carry_{name}")).alias(name)
            for name, column in columns.items()
        ]
        return df.select(*rows.columns, *merged)

    if not boundaries.most:
        return [
            (
                scan_unsliced(rows, keys)
                if keys
                else scan_unsliced(_with_slice(rows, lit(0)), ["_slice"])
            )
        ]
    if not keys:
        return [scan_sliced(rows.withColumn("_cuts", boundaries.points.scalar()))]
    boundary_points = broadcast(boundaries.points)
    return [
        scan_unsliced(join_null_safe(rows, boundary_points, keys, "left_anti"), keys),
        scan_sliced(join_null_safe(rows, boundary_points, keys, "inner")),
    ]


class _SliceBoundaries(NamedTuple):
    points: DataFrame
    most: int
    hit_copies: bool
    estimated_rows: int


def _sample_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    has_duplicates: bool,
    rows_per_slice: int,
) -> _SliceBoundaries:
    """Return sorted `_cuts` for groups sampled more than once. `most` is the maximum per group."""
    # Sample duplicates independently, so a heavily duplicated row appears more than once.
    row_hash = (
        xxhash64(monotonically_increasing_id())
        if has_duplicates
        else xxhash64(*keys, *order)
    )
    sampled = (
        rows.select(*keys, struct(*order).alias("_place"), row_hash.alias("_lot"))
        .filter(col("_lot") % rows_per_slice == 0)
        .orderBy("_lot")
        .limit(MAX_BOUNDARIES)
        .groupBy(*keys)
        .agg(
            sort_array(collect_set("_place")).alias("_cuts"),
            F.count("*").alias("_draws"),
        )
    )
    should_split = col("_draws") > 1
    boundary_points, metrics = run_with_metrics(
        checkpoint,
        sampled,
        most=zeroifnull(F.max(when(should_split, size("_cuts")))),
        hit_copies=count_if(size("_cuts") < col("_draws")) > 0,
        estimated_rows=zeroifnull(F.sum("_draws")) * rows_per_slice,
    )
    return _SliceBoundaries(
        boundary_points.filter(should_split).drop("_draws"), **metrics
    )


def _assign_slices(
    rows: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add `_slice`, the number of the group's boundaries (`_cuts`) at or before the row."""
    # A binary search, unrolled so that it stays in generated code and never copies the array.
    slice_index = col("_found")
    df = rows.withColumn("_found", lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        reached_boundary = get("_cuts", slice_index + (2**bit - 1)) <= struct(*order)
        df = df.withColumn(
            "_found", slice_index + when(reached_boundary, 2**bit).otherwise(0)
        )
    return _with_slice(df, slice_index)


def _with_slice(rows: DataFrame, slice_index: Column) -> DataFrame:
    # `explode` keeps the optimizer from inlining the search into an exponentially large expression.
    return rows.withColumn("_slice", explode(array(slice_index)))


def _with_carries(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, ScanColumn],
) -> DataFrame:
    """Add `_carry_<name>` for each column, holding the contribution of the group's other slices."""
    # Without keys, all summaries (at most the boundary count plus one) share a window partition.
    summary_window = Window.partitionBy(*(keys or [col("_slice") >= 0])).orderBy(
        "_slice"
    )
    summaries, carries = [], []
    for name, column in columns.items():
        summaries.append(column.summary(col(name), struct(*order)).alias(name))
        carries.append(column.carry(col(name), summary_window).alias(f"_carry_{name}"))
    slice_carries = (
        sliced.groupBy(*keys, "_slice")
        .agg(*summaries)
        .select(*keys, "_slice", *carries)
    )
    return join_null_safe(sliced, broadcast(slice_carries), [*keys, "_slice"], "left")


def _rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _add_carry(local: Column, carry: Column) -> Column:
    return local + coalesce(carry, lit(0))


def row_number() -> ScanColumn:
    """Return the 1-based row number within the group, as a 64-bit integer."""
    return running_sum(lit(1))


def running_sum(value: Column) -> ScanColumn:
    """Return the cumulative sum through the current row. `value` must be non-null."""
    return ScanColumn(
        local=lambda window: F.sum(value).over(_rows_through_current(window)),
        summary=lambda local, sort_key: F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(
            _rows_before_current(window)
        ),
        merge=_add_carry,
    )


def running_max(value: Column) -> ScanColumn:
    """Return the cumulative maximum through the current row."""
    return ScanColumn(
        local=lambda window: F.max(value).over(_rows_through_current(window)),
        summary=lambda local, sort_key: F.max(value),
        carry=lambda slice_max, window: F.max(slice_max).over(
            _rows_before_current(window)
        ),
        merge=greatest,
    )


def lag_value(value: Column) -> ScanColumn:
    """Return the previous row's value, or null for the first row. `value` must be non-null."""
    return ScanColumn(
        local=lambda window: lag(value).over(window),
        summary=lambda local, sort_key: max_by(value, sort_key),
        carry=lambda last_value, window: lag(last_value).over(window),
        merge=coalesce,
    )


def lead_value(value: Column) -> ScanColumn:
    """Return the next row's value, or null for the last row. `value` must be non-null."""
    return ScanColumn(
        local=lambda window: lead(value).over(window),
        summary=lambda local, sort_key: min_by(value, sort_key),
        carry=lambda first_value, window: lead(first_value).over(window),
        merge=coalesce,
    )


def trailing_values(value: Column, count: int) -> ScanColumn:
    """Collect the non-null values of the last `count` rows through this one, newest first."""

    def local(window: WindowSpec) -> Column:
        return reverse(collect_list(value).over(window.rowsBetween(1 - count, 0)))

    def carry(slice_tail: Column, window: WindowSpec) -> Column:
        return flatten(
            reverse(collect_list(slice_tail).over(window.rowsBetween(-count, -1)))
        )

    def merge(local_values: Column, carried_values: Column) -> Column:
        return F.slice(
            coalesce(flatten(array(local_values, carried_values)), local_values),
            1,
            count,
        )

    return ScanColumn(local, max_by, carry, merge)


def run_number(value: Column) -> ScanColumn:
    """Number each run of consecutive equal values, starting at 1. `value` must be non-null."""

    def local(window: WindowSpec) -> Column:
        is_run_start = ~lag(value).over(window).eqNullSafe(value)
        return count_if(is_run_start).over(_rows_through_current(window))

    def summary(local_run_no: Column, sort_key: Column) -> Column:
        return struct(
            F.max(local_run_no).alias("runs"),
            min_by(value, local_run_no).alias("opens"),
            max_by(value, local_run_no).alias("closes"),
        )

    def carry(slice_summary: Column, window: WindowSpec) -> Column:
        continues_run = lag(slice_summary.closes).over(window) == slice_summary.opens
        return F.sum(slice_summary.runs).over(_rows_before_current(window)) - count_if(
            continues_run
        ).over(_rows_through_current(window))

    return ScanColumn(local, summary, carry, _add_carry)


def streak_length(condition: Column) -> ScanColumn:
    """Count the consecutive rows, ending at the current row, where non-null `condition` is true."""

    def local(window: WindowSpec) -> Column:
        row_count = F.count(lit(1)).over(_rows_through_current(window))
        last_reset = F.max(when(condition, 0).otherwise(row_count)).over(
            _rows_through_current(window)
        )
        return struct(row_count.alias("rows"), (row_count - last_reset).alias("length"))

    def carry(end_state: Column, window: WindowSpec) -> Column:
        row_count = F.sum(end_state.rows).over(_rows_through_current(window))
        last_reset = when(end_state.length == end_state.rows, 0).otherwise(
            row_count - end_state.length
        )
        return (
            row_count
            - end_state.rows
            - F.max(last_reset).over(_rows_before_current(window))
        )

    def merge(state: Column, carried_length: Column) -> Column:
        return _add_carry(
            state.length, when(state.length == state.rows, carried_length)
        )

    return ScanColumn(local, lambda state, sort_key: F.max(state), carry, merge)


def collapse_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    drop_copies: bool = False,
) -> DataFrame:
    """Return one row per run of consecutive equal `value_col` values in each group.

    `run_no` is the 1-based run number and `length` its row count. `first_at` and `last_at` are the
    leading order column on a run's first and last row, and `next_at` is where the next run starts.
    """
    order_col = col(order[0])
    columns = {"run_no": run_number(col(value_col)), "next_at": lead_value(order_col)}
    return union_by_name(
        df.groupBy(*keys, "run_no", value_col).agg(
            F.count("*").alias("length"),
            F.min(order_col).alias("first_at"),
            F.max(order_col).alias("last_at"),
            when(F.count("next_at") == F.count("*"), F.max("next_at")).alias("next_at"),
        )
        for df in ordered_scan_parts(rows, keys, order, drop_copies, **columns)
    )
