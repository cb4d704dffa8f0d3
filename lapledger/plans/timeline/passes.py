"""Count passes, where one car gains a position and another drops to the position it vacated.

Joining individual moves would produce every pair within a second, which is quadratic in a session's
update rate. Instead, a car's moves between two adjacent positions are collected into one row per
one-second bucket. Join fan-out then depends only on the number of cars, and the pairs between two
buckets are counted without being materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    transform,
    unix_micros,
    when,
    zeroifnull,
)

from lapledger.plans.timeline.updates import CAR, with_previous_position
from lapledger.runtime import stage

PASS_TOLERANCE_MICROS = 1_000_000
# Moves are joined within time blocks of this many buckets, each one tolerance wide. A gain near a
# block boundary is also replicated to the adjacent block.
_BUCKETS_PER_BLOCK = 8

_PASS_JOIN_KEYS = ["session_key", "place", "block"]


def count_passes(
    updates: DataFrame, tolerance: int = PASS_TOLERANCE_MICROS
) -> DataFrame:
    """Count passes made, passes suffered and distinct rivals passed per session and car.

    A gain and a loss form a pass if they are at most `tolerance` microseconds apart.
    """
    passes_by_role = count_passes_by_pair(updates, tolerance).selectExpr(
        "session_key",
        "stack(2, passer, passes, NULL, passed, NULL, passes) AS (driver_number, made, suffered)",
    )
    return passes_by_role.groupBy(*CAR).agg(
        zeroifnull(F.sum("made")).alias("passes_made"),
        zeroifnull(F.sum("suffered")).alias("passes_suffered"),
        count("made").alias("rivals_passed"),
    )


def count_passes_by_pair(
    updates: DataFrame, tolerance: int = PASS_TOLERANCE_MICROS
) -> DataFrame:
    """Count `passes` for each session, `passer` and `passed` car."""
    position = col("position")
    prev_position = col("held")
    ts = col("at")
    moves = stage(
        with_previous_position(updates)
        .filter(F.abs(position - prev_position) == 1)
        .select(
            *CAR,
            least(position, prev_position).alias("place"),
            (position < prev_position).alias("gains"),
            unix_micros("recorded_at").alias("at"),
        )
    )
    block_size = tolerance * _BUCKETS_PER_BLOCK
    candidate_blocks = array_distinct(
        array(
            _floor_to_step(ts - tolerance, block_size),
            _floor_to_step(ts + tolerance, block_size),
        )
    )
    gains = _bucket_move_times(
        moves.filter("gains").withColumn("block", explode(candidate_blocks)), tolerance
    )
    losses = _bucket_move_times(
        moves.filter("NOT gains").withColumn("block", _floor_to_step(ts, block_size)),
        tolerance,
    )
    return (
        gains.toDF(*_PASS_JOIN_KEYS, "passer", "gained_at")
        .join(
            losses.toDF(*_PASS_JOIN_KEYS, "passed", "lost_at").hint("merge"),
            _PASS_JOIN_KEYS,
        )
        .filter(col("passer") != col("passed"))
        .groupBy("session_key", "passer", "passed")
        .agg(
            F.sum(
                _count_pairs_within(col("gained_at"), col("lost_at"), tolerance)
            ).alias("passes")
        )
        .filter(col("passes") > 0)
    )


def _floor_to_step(ts: Column, step: int) -> Column:
    return ts - pmod(ts, lit(step))


def _bucket_move_times(moves: DataFrame, bucket_size: int) -> DataFrame:
    """Collect move timestamps into one row per join key, car and time bucket."""
    return (
        moves.repartition(*_PASS_JOIN_KEYS)
        .groupBy(
            *_PASS_JOIN_KEYS,
            "driver_number",
            _floor_to_step(col("at"), bucket_size).alias("stretch"),
        )
        .agg(collect_list("at"))
        .drop("stretch")
    )


def _count_pairs_within(left: Column, right: Column, tolerance: int) -> Column:
    """Count timestamp pairs, one from each array, that are at most `tolerance` apart."""

    def sum_ranks(offset: int) -> Column:
        # Merge and sort both arrays, tagging `left` elements in the lowest bit. A tagged element's
        # index is the number of `right` elements up to it plus a term independent of the offset.
        tagged_left = transform(left, lambda ts: (ts + offset) * 2 + 1)
        merged = sort_array(concat(tagged_left, transform(right, lambda ts: ts * 2)))
        left_indexes = transform(
            merged, lambda tagged_ts, index: tagged_ts.bitwiseAND(1) * index
        )
        return aggregate(
            left_indexes, lit(0).cast("long"), lambda acc, index: acc + index
        )

    max_distance = greatest(
        array_max(left) - array_min(right), array_max(right) - array_min(left)
    )
    total_pairs = array_size(left).cast("long") * array_size(right)
    return when(max_distance <= tolerance, total_pairs).otherwise(
        sum_ranks(tolerance) - sum_ranks(-tolerance - 1)
    )
