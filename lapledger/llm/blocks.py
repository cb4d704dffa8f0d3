"""Partition texts into blocks that support multiple passes with a single shuffle.

The first pass emits lookup requests for a block's content. These are resolved against the rest of
the corpus, and the responses are cogrouped with the block. All passes in one plan reuse the same
shuffle files, so only requests and responses are shuffled afterwards. Blocks are assigned and
sorted by content or by previously staged ids, so every pass, including a retried task, sees the
same bytes at the same offsets.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lapledger.llm.batches import to_record_batch
from lapledger.operators.joins import join_lookup
from lapledger.runtime import stage

# Estimated per-row overhead, so that empty texts also count towards the block size.
_ROW_BYTES = 64


class TextBlocks:
    """Rows with a non-null binary `text`, partitioned into `count` blocks of about `block_bytes`.

    Rows carry their `block` number and are sorted within a block by the `order` column, then by
    text. Rows that tie on both have no defined order, and share a block unless together they exceed
    the block size. Long texts are never split.
    """

    def __init__(self, rows: DataFrame, order: str, block_bytes: int):
        rows = rows.withColumn("block", xxhash64(order, "text"))
        hash_stats = rows.groupBy("block").agg(
            F.sum(octet_length("text") + _ROW_BYTES).alias("bytes"),
            count("*").alias("copies"),
        )
        is_hot = (col("copies") > 1) & (col("bytes") > block_bytes)
        total_bytes, hot_count = hash_stats.agg(
            zeroifnull(F.sum("bytes")), count_if(is_hot)
        ).first()
        if hot_count:
            rows = _salt_hot_hashes(
                rows, stage(hash_stats.filter(is_hot).select("block"))
            )
        self.count = max(1, math.ceil(total_bytes / block_bytes))
        self.schema = rows.schema
        self._rows = rows.withColumn("block", pmod("block", lit(self.count)))
        self._order = [(order, "ascending"), ("text", "ascending")]

    def visit(
        self, func: Callable[[pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        order, groups = self._order, self._groups()
        return groups.applyInArrow(
            lambda rows: func(to_record_batch(rows.sort_by(order))), schema
        )

    def revisit(
        self,
        responses: DataFrame,
        func: Callable[[pa.RecordBatch, pa.RecordBatch], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` to each block and its `responses`, if any, cogrouped on `block`."""
        order = self._order

        def process_cogroup(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
            return func(
                to_record_batch(rows.sort_by(order)), to_record_batch(block_responses)
            )

        return (
            self._groups()
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_cogroup, schema)
        )

    def _groups(self) -> GroupedData:
        # Re-alias the columns so the analyzer can tell the passes apart. They still share a shuffle.
        return self._rows.toDF(*self._rows.columns).groupBy("block")


def _salt_hot_hashes(rows: DataFrame, hot_hashes: DataFrame) -> DataFrame:
    """Assign a per-row hash to each row whose `block` hash is in `hot_hashes`.

    These rows cannot be distinguished by content, so only they are staged with a generated id.
    """
    flagged = join_lookup(
        rows, hot_hashes.withColumn("is_crowded", lit(True)), ["block"], "left"
    )
    hot_rows = flagged.filter("is_crowded").select(rows.columns)
    salted = stage(
        hot_rows.withColumn("block", xxhash64(monotonically_increasing_id()))
    )
    return flagged.filter("is_crowded IS NULL").select(rows.columns).union(salted)
