"""Deterministic, bounded-size sampling for fitting models and auditing results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    isnotnull,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

HELD_OUT_FOLDS = 5
_UNIFORM_RESOLUTION = 2**52


def is_held_out() -> Column:
    """Check whether `doc_id` is in the 20% test split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS).eqNullSafe(0)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash `columns` to a deterministic value in the open interval (0, 1)."""
    return (
        pmod(xxhash64(*columns), lit(_UNIFORM_RESOLUTION)) + 0.5
    ) / _UNIFORM_RESOLUTION


def majority_vote_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one `label` of 0 or 1 per `doc_id` by majority vote, dropping ties."""
    votes = (
        labels.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(avg(column).alias("vote"))
    )
    return votes.filter("vote != 0.5").selectExpr("doc_id", "int(vote > 0.5) AS label")


def bounded_sample(
    df: DataFrame, sampling_key: Column, limit: int, strata: Sequence[str] = ()
) -> DataFrame:
    """Return the `limit` rows with the lowest `sampling_key` in each stratum.

    Assumes a uniformly distributed key and a small number of non-null strata. The first pass counts
    rows per stratum. The second filters each stratum to about twice `limit` rows before the
    shuffle, so shuffle size does not grow with the table.
    """
    stratum = xxhash64(lit(0), *strata)
    fraction = lit(0.0)
    for value, count in df.groupBy(stratum).count().collect():
        fraction = when(stratum == value, (2 * limit + 50) / count).otherwise(fraction)
    sampled_df = df.filter(sampling_key < fraction)
    if not strata:
        return sampled_df.orderBy(sampling_key).limit(limit)
    row_num = row_number().over(Window.partitionBy(*strata).orderBy(sampling_key))
    return (
        sampled_df.withColumn("_place", row_num)
        .filter(col("_place") <= limit)
        .drop("_place")
    )
