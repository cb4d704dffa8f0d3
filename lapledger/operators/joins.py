"""Joins that handle skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
That excludes the most common case here, an aggregate joined back to its source rows, so these
joins salt hot keys explicitly.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from lapledger.operators.keyed import join_null_safe
from lapledger.runtime import (
    cached,
    checkpoint,
    fits_broadcast,
    run_with_metrics,
    get_shuffle_partitions,
    get_slice_rows,
    spread,
    stage,
    stage_and_count,
)

MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SLICE = 16

Joiner = Callable[[DataFrame], DataFrame]


class _HotKeySalter:
    """Salts the rows of each hot key and replicates the other side's matching rows for every salt.

    Hot keys are detected by sampling, and only the most frequent are kept to bound the broadcast
    size. A missed key is still joined correctly, but by a single task.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        spark = rows.sparkSession
        fraction = min(1.0, _SAMPLES_PER_SLICE / get_slice_rows(spark))
        num_slices = ceil(col("count") / fraction / get_slice_rows(spark))
        hot_keys = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(*keys)
            .count()
            .filter(num_slices > 1)
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .select(
                *keys,
                least(num_slices, lit(4 * get_shuffle_partitions(spark))).alias(
                    "_salts"
                ),
            )
        )
        self._hot, metrics = run_with_metrics(checkpoint, hot_keys, hot_keys=count("*"))
        self._plain_keys = list(keys)
        self.keys = [*keys, "_salt"] if metrics["hot_keys"] else list(keys)

    def deal(self, rows: DataFrame) -> DataFrame:
        # The partition id separates duplicate rows, and only integers are hashed so that wide
        # columns can still be pruned. Salts ignore row order, so they are stable on task retry.
        integer_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, IntegralType)
        ]
        row_hash = xxhash64(spark_partition_id(), *integer_cols)
        return self._with_salt(rows, lambda num_salts: pmod(row_hash, num_salts))

    def copy(self, table: DataFrame) -> DataFrame:
        return self._with_salt(
            table, lambda num_salts: explode(sequence(lit(0), num_salts - 1))
        )

    def merge(self, salted: DataFrame, table: DataFrame) -> DataFrame:
        return salted.join(self.copy(table).hint("merge"), self.keys).drop("_salt")

    def _with_salt(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self.keys == self._plain_keys:
            return rows
        with_salt_counts = join_null_safe(
            rows, broadcast(self._hot), self._plain_keys, "left"
        )
        return with_salt_counts.withColumn(
            "_salt", salt_fn(coalesce("_salts", lit(1)))
        ).drop("_salts")


class LookupTable:
    """A table with few rows per key, prepared for joins with the key distribution of `asked`.

    The table is broadcast if its estimated or staged size is within Spark's broadcast threshold.
    Otherwise it uses a shuffle join with salted hot keys.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], asked: DataFrame):
        self._keys = list(keys)
        self._salting = None
        if not fits_broadcast(table):
            table = stage(table)
            if not fits_broadcast(table):
                self._salting = _HotKeySalter(asked, keys)
        self._table = self._salting.copy(table) if self._salting else broadcast(table)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if not self._salting:
            return rows.join(self._table, self._keys, how)
        return (
            self._salting.deal(rows)
            .join(self._table, self._salting.keys, how)
            .drop("_salt")
        )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, handling key skew in `rows`."""
    return LookupTable(table, keys, rows).join(rows, how)


class ShuffledJoin:
    """A reusable shuffle join to tables with few rows per key, salting the hot keys of `asked`.

    Tables are never broadcast, since in a loop that would go through the Spark driver on every
    iteration. Hot keys are detected only once.
    """

    def __init__(self, asked: DataFrame, keys: Sequence[str]):
        self._salting = _HotKeySalter(asked, keys)

    def join(self, rows: DataFrame, table: DataFrame, row_count: int = 0) -> DataFrame:
        """Join `rows` to `table`. Pass an approximate `row_count` to also bound rows per task."""
        salted = spread(self._salting.deal(rows), row_count, *self._salting.keys)
        return self._salting.merge(salted, table)


@contextmanager
def resident(rows: DataFrame, *keys: str) -> Iterator[Joiner]:
    """Cache `rows` and yield a function that joins them to a table on `keys`, for use in a loop.

    The cached rows are salted, partitioned and sorted by key, so each call shuffles and sorts only
    the table. The table is never broadcast, which would go through the Spark driver on every call.
    """
    spark = rows.sparkSession
    staged, row_count = stage_and_count(rows)
    salter = _HotKeySalter(staged, keys)
    num_partitions = min(
        get_shuffle_partitions(spark), row_count // get_slice_rows(spark) + 2
    )
    salted = salter.deal(staged).repartition(num_partitions, *salter.keys)
    with cached(salted.sortWithinPartitions(*salter.keys)) as cached_rows:
        yield lambda table: salter.merge(cached_rows, table)
