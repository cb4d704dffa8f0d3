"""Range partitioning for growing tables, where a range is split once it gets too large.

New keys tend to be the highest, so they land in the last range. A late-arriving key touches one
range of bounded size, regardless of how much history the table holds.
"""

import json
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, floor, from_json, get, lit, when

from lapledger.operators.ordered import running_sum, ordered_scan
from lapledger.runtime import stage


class KeyRanges(NamedTuple):
    """Range ids (`numbers`) in key order and their inclusive lower bounds (`starts`).

    The first range has no lower bound and also holds null keys. When a range is split, its lowest
    subrange keeps the id, so no other range is renumbered.
    """

    numbers: list[int]
    starts: list[int | str]

    def number_of(self, column: str, data_type: str) -> Column:
        """Return an expression that finds each row's range id by binary search."""
        lower_bounds = _array_literal(self.starts, data_type)
        steps = [2**bit for bit in reversed(range(len(self.starts).bit_length()))]

        def advance(offset: Column, step: Column) -> Column:
            meets_bound = get(lower_bounds, offset + step - 1) <= col(column)
            return when(meets_bound, offset + step).otherwise(offset)

        index = (
            aggregate(_array_literal(steps, "int"), lit(0), advance)
            if steps
            else lit(0)
        )
        return get(_array_literal(self.numbers, "int"), index)

    def split_at(self, keys: list[int | str]) -> Self:
        """Return a copy with a new range starting at each of `keys`."""
        new_ranges = zip(keys, range(len(self.numbers), len(self.numbers) + len(keys)))
        ranges = sorted([*zip(self.starts, self.numbers[1:]), *new_ranges])
        return type(self)(
            [self.numbers[0], *[n for _, n in ranges]], [key for key, _ in ranges]
        )


def find_split_keys(
    df: DataFrame, partition: Column, column: str, chunk_size: int
) -> list[int | str]:
    """Return the keys that split each partition of `df` into chunks of about `chunk_size` rows.

    Rows with the same key stay in one chunk. At most one key is collected per `chunk_size` rows.
    """
    key_counts = stage(
        df.groupBy(partition.alias("part"), col(column).alias("key")).count()
    )
    totals = ordered_scan(
        key_counts, ["part"], ["key"], total=running_sum(col("count"))
    )
    chunks = totals.withColumn(
        "piece", floor((col("total") - col("count")) / chunk_size)
    )
    split_keys = (
        chunks.filter("piece > 0")
        .groupBy("part", "piece")
        .agg(F.min("key").alias("key"))
    )
    return sorted(row.key for row in split_keys.collect())


def _array_literal(values: list, data_type: str) -> Column:
    # A JSON string takes a single JVM call, and the optimizer constant-folds it into an array.
    return from_json(lit(json.dumps(values)), f"array<{data_type}>")
