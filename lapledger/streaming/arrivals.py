"""Deduplication of updates across micro-batches, with no limit on lateness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, first, rank, row_number

from lapledger.operators.keyed import union_with_label
from lapledger.runtime import spread
from lapledger.sinks.versioned import VersionedTable

_SEQS_PER_BLOCK = 4_096


def deduplicate_batch(
    batch_df: DataFrame,
    seen_table: VersionedTable,
    batch_id: int,
    dedup_keys: Sequence[str],
) -> DataFrame:
    """Return the batch's distinct rows whose `dedup_keys` are not yet in `seen_table`.

    Duplicates share a timestamp, so only the weekly partitions that the batch touches are read. A
    very late row requires scanning only its own week, not all the history since then.
    """
    seen_df = seen_table.read(before=batch_id, near=batch_df)
    return batch_df.distinct().join(seen_df, list(dedup_keys), "left_anti")


def deduplicate_batch_by_seq(
    batch_df: DataFrame, seen_table: VersionedTable, batch_id: int
) -> DataFrame:
    """Like `deduplicate_batch` keyed on `seq`, but shuffle the batch only once.

    Updates that were sent together stay co-located, so they compress well and per-session
    aggregations can reduce them map-side before the next shuffle.
    """
    seen_df = seen_table.read(before=batch_id, near=batch_df).select("seq").dropna()
    union_df = union_with_label("_is_new", {True: batch_df, False: seen_df})
    blocks_df = union_df.withColumn(
        "_block", expr(f"seq div {_SEQS_PER_BLOCK}")
    ).repartition("_block")
    value_columns = [column for column in batch_df.columns if column != "seq"]
    dedup_window = Window.partitionBy("_block", "seq").orderBy(
        "_is_new", *value_columns
    )
    is_first_occurrence = row_number().over(dedup_window) == rank().over(dedup_window)
    return (
        spread(blocks_df, union_df.count(), "_block")
        .withColumn(
            "_is_first", first("_is_new").over(dedup_window) & is_first_occurrence
        )
        .filter("_is_first")
        .select(batch_df.columns)
    )
