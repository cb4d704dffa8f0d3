"""Fuzzy matching of strings within Levenshtein distance 2, without a cross join.

Each reference string is split into segments. Two edits affect at most two segments, so a matching
string contains all the others, offset by any preceding edits. Hashing the remainder after omitting
each pair of segments turns the search into an equi-join with no false negatives. The number of
blocking keys per string is independent of its length, and each key covers most of the string, so a
common first name does not create a large block.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from lapledger.runtime import get_shuffle_partitions, stage

MAX_EDITS = 2
SEGMENTS = 8


def fuzzy_join(
    probe_df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `probe_df` to `reference_df` where their `text` values are within edit distance 2.

    Rows must also match exactly on `keys`. Returns `keys`, `text`, `match` and `distance`.
    """
    all_shifts = list(product((-1, 0, 1), repeat=MAX_EDITS))
    return _matches(
        _assign_text_ids(probe_df, keys),
        _assign_text_ids(reference_df, keys),
        keys,
        all_shifts,
    )


def fuzzy_self_join(texts: DataFrame) -> DataFrame:
    """Return each pair of distinct strings within edit distance 2, ordered as `text` < `match`.

    Each pair only needs to be probed in one direction: from the longer string or, for equal
    lengths, from the one whose insertion precedes its deletion.
    """
    texts_with_ids = _assign_text_ids(texts, [])
    matches = _matches(
        texts_with_ids, texts_with_ids, [], [(0, 0), (0, 1), (1, 0), (1, 1), (1, -1)]
    )
    ordered_pair = least("text", "match").alias("text"), greatest(
        "text", "match"
    ).alias("match")
    return matches.filter(col("distance") > 0).select(*ordered_pair).distinct()


def _assign_text_ids(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    distinct = texts.select(*keys, "text").distinct()
    return stage(distinct.withColumn("text_no", monotonically_increasing_id()))


def _matches(
    probe_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    shifts: Sequence[tuple[int, int]],
) -> DataFrame:
    """Find candidate pairs by signature and filter them by edit distance.

    A string has up to 252 signatures, so signature rows carry its ID and the text is joined back
    only for candidate pairs.
    """
    index = _build_signatures(reference_df, keys, [(0, 0)]).withColumnRenamed(
        "text_no", "match_no"
    )
    match_texts = reference_df.selectExpr("text_no AS match_no", "text AS match")
    return (
        _build_signatures(probe_df, keys, shifts)
        .join(index.hint("merge"), [*keys, "signature"])
        .select("text_no", "match_no")
        .distinct()
        .join(probe_df.hint("merge"), "text_no")
        .join(match_texts.hint("merge"), "match_no")
        .select(*keys, "text", "match")
        .withColumn("distance", explode(array(levenshtein("text", "match", MAX_EDITS))))
        .filter(col("distance") >= 0)
    )


def _explode_pairs(pairs: Sequence[tuple[int, int]], *names: str) -> Column:
    return expr(f"inline(array({', '.join(map(str, pairs))}))").alias(*names)


def _build_signatures(
    texts: DataFrame, keys: Sequence[str], shifts: Sequence[tuple[int, int]]
) -> DataFrame:
    """Build one blocking key per pair of omitted segments and pair of length changes in `shifts`.

    The input is repartitioned first, because Spark would otherwise size tasks by the input rows
    rather than the exploded signatures.
    """
    first, second = col("first"), col("second")
    early_shift = col("early_shift")
    total_shift = col("early_shift") + col("late_shift")
    length = col("listed_length")

    def segment_start(segment: Column) -> Column:
        return floor(segment * length / SEGMENTS).cast("int")

    def shifted_substring(start: Column, end: Column, shift: Column) -> Column:
        return col("text").substr(start + shift + 1, end - start)

    signature = xxhash64(
        length,
        first,
        second,
        shifted_substring(lit(0), segment_start(first), lit(0)),
        shifted_substring(segment_start(first + 1), segment_start(second), early_shift),
        shifted_substring(segment_start(second + 1), length, total_shift),
    )
    return (
        texts.repartition(get_shuffle_partitions(texts.sparkSession), "text_no")
        .select("*", _explode_pairs(shifts, "early_shift", "late_shift"))
        .withColumn("listed_length", F.length("text") - total_shift)
        .filter(length >= 0)
        .select(
            "*",
            _explode_pairs(
                list(combinations(range(SEGMENTS), MAX_EDITS)), "first", "second"
            ),
        )
        .select(*keys, "text_no", signature.alias("signature"))
    )
