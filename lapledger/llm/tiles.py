"""Pairwise comparison within arbitrarily large groups, tiled to bound the task size.

A group of up to `tile_rows` rows is a single tile. Larger groups are hash-partitioned into parts of
about that size, with one tile per part and one per pair of parts. Each pair of rows is compared in
exactly one tile, skewed groups are spread across all tasks, and no pair is materialized as a row.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from lapledger.operators.joins import join_lookup


class TileBatch(NamedTuple):
    """A batch of complete tiles, stored contiguously in `rows`.

    Each tile has two parts, [start, middle) and [middle, end). If the second part is empty, the
    rows of the first are compared with each other.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray


def assign_tiles(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    tile_rows: int,
    across_parts: Column | bool = True,
    is_host: Column | bool = False,
) -> DataFrame:
    """Replicate each row once per `tile` it belongs to, and add its `side` in that tile.

    Rows where `across_parts` is false are compared only within their own part. Rows where `is_host`
    is true need only be compared with their group's non-host rows, of which there must be at least
    one.
    """
    host_parts, non_host_parts = (
        ceil(count_if(lit(is_host) == value) / tile_rows) for value in (True, False)
    )
    part_counts_df = df.groupBy(*keys).agg(
        host_parts.alias("_hosts"), (host_parts + non_host_parts).alias("_parts")
    )
    num_host_parts = zeroifnull("_hosts")
    num_parts = coalesce("_parts", lit(1))
    row_hash = xxhash64(id_col, *keys)
    other_part = col("_partner")
    row_part = when(lit(is_host), pmod(row_hash, num_host_parts)).otherwise(
        num_host_parts + pmod(row_hash, num_parts - num_host_parts)
    )
    eligible_parts = sequence(
        when(lit(is_host), num_host_parts).otherwise(0), num_parts - 1
    )
    paired_parts = when(lit(across_parts), eligible_parts).otherwise(array(row_part))
    return (
        join_lookup(df, part_counts_df.filter("_parts > 1"), keys, "left")
        .withColumn("_partner", explode(paired_parts))
        .select(
            *df.columns,
            (
                least(row_part, other_part) * num_parts + greatest(row_part, other_part)
            ).alias("tile"),
            (row_part > other_part).cast("int").alias("side"),
        )
    )


def map_tiles(
    tiled_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    compare_fn: Callable[[TileBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by tile and apply `compare_fn` to tile batches. Keys must be non-null numbers."""
    tile_cols = [*keys, "tile"]
    sorted_df = tiled_df.repartition(*tile_cols).sortWithinPartitions(
        *tile_cols, "side", id_col
    )
    return sorted_df.mapInArrow(
        lambda batches: map(compare_fn, _rebatch_by_tile(batches, tile_cols)), schema
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], tile_cols: Sequence[str]
) -> Iterator[TileBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = _find_tile_starts(rows, tile_cols)[-1]
        if last_start:
            yield _to_tile_batch(rows[:last_start], tile_cols)
        pending = [rows[last_start:]]
    yield from (_to_tile_batch(rows, tile_cols) for rows in pending)


def _find_tile_starts(rows: pa.RecordBatch, tile_cols: Sequence[str]) -> np.ndarray:
    key_changed = np.any(
        [np.diff(rows[name].to_numpy()) != 0 for name in tile_cols], axis=0
    )
    return np.flatnonzero(np.r_[True, key_changed])


def _to_tile_batch(rows: pa.RecordBatch, tile_cols: Sequence[str]) -> TileBatch:
    starts = _find_tile_starts(rows, tile_cols)
    ends = np.r_[starts[1:], len(rows)]
    return TileBatch(
        rows, starts, ends - np.add.reduceat(rows["side"].to_numpy(), starts), ends
    )
