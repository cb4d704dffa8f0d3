"""Helpers for deduplication by key, null-safe joins and unions.

Source order is always an explicit column. Deduplication uses an aggregate rather than a window, so
a hot key is reduced on the map side instead of sending all its rows to one task.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, min_by


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Column,
    agg_fn: Callable[[str, str | Column], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    return df.groupBy(*keys).agg(
        *[agg_fn(column, order).alias(column) for column in value_cols]
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Column
) -> DataFrame:
    """Return the row with the lowest `order` for each key, preserving null values."""
    return _select_row_per_key(df, keys, order, min_by)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Column
) -> DataFrame:
    """Return the row with the highest `order` for each key, preserving null values."""
    return _select_row_per_key(df, keys, order, max_by)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal. Key columns come from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
