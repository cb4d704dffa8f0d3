"""Approximate aggregations using mergeable sketches with bounded memory per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    xxhash64,
)

from lapledger.functions.timing import lap_time_ms
from lapledger.plans.results.laps import SEGMENTS
from lapledger.schemas import TableSpec

DRIVER_SKETCHES = TableSpec(
    "driver_sketches",
    "season_id bigint, track string, line_count bigint, sketch binary",
    key=("season_id",),
)
# 2**13 registers: at most 8 KiB per sketch, for a standard error of about 1.2%.
SKETCH_LG_CONFIG_K = 13

QUANTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

HEAVY_HITTER_SHARE = 0.0015
# With this many counters, the frequent-items sketch's error is below 0.00022 of the row count.
MAX_TRACKED_CARS = 10_000
_SKETCHES_PER_MERGE = 256


def build_driver_sketches(race_lines_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of driver names for each season and track."""
    return (
        race_lines_df.dropna(subset=["track", "driver"])
        .groupBy("season_id", "track")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg(xxhash64("driver"), SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )


def estimate_distinct_drivers(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct `drivers` per track across seasons; a null track marks the grand total."""
    return sketches_df.rollup("track").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("drivers"),
    )


def estimate_lap_time_quantiles(qualifying_lines_df: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 lap times per track. Each value is an observed lap time."""
    laps_df = qualifying_lines_df.select(
        "track", explode(array(*map(lap_time_ms, SEGMENTS))).alias("lap_ms")
    ).dropna()
    quantiles = percentile_approx("lap_ms", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return laps_df.groupBy("track").agg(
        count("*").alias("time_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
    )


def find_heavy_hitter_cars(
    updates_df: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find cars whose estimated share of all updates exceeds `min_share`, in a single pass.

    Each task builds one frequent-items sketch. The sketches are merged in two stages so that no
    single task has to merge all of them.
    """
    sketches_df = (
        updates_df.dropna(subset="driver_number")
        .withColumn("merge", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .withColumn("car", concat_ws(" ", "session_key", "driver_number"))
        .groupBy("merge")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(car, {MAX_TRACKED_CARS})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would fail.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        F.sum("total").alias("total"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_CARS})").alias("sketch"),
    )
    car_key = split("item", " ").cast("array<bigint>")
    return (
        merged_df.select(
            "total", inline(expr(f"approx_top_k_estimate(sketch, {MAX_TRACKED_CARS})"))
        )
        .filter(col("count") > min_share * col("total"))
        .select(
            car_key[0].alias("session_key"),
            car_key[1].alias("driver_number"),
            col("count").alias("updates"),
        )
    )
