"""How qualifying positions convert into race positions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from lapledger.functions.scoring import places_gained
from lapledger.operators.rankings import match_quali_and_race_entries


def compute_position_transitions(race_results: DataFrame) -> DataFrame:
    """Compute the count, share and cumulative share of race positions per qualifying position."""
    counts = (
        match_quali_and_race_entries(race_results)
        .groupBy("quali_position", "race_position")
        .agg(count("*").alias("pairs"))
    )
    quali_window = Window.partitionBy("quali_position")
    total_pairs = F.sum("pairs").over(quali_window)
    return counts.withColumns(
        {
            "share": col("pairs") / total_pairs,
            "share_or_better": F.sum("pairs").over(
                quali_window.orderBy("race_position")
            )
            / total_pairs,
        }
    )


def compute_circuit_predictability(race_results: DataFrame) -> DataFrame:
    """Compute mean position change, qualifying-to-race correlation and pole win rate per circuit."""
    start = col("quali_position")
    finish = col("race_position")
    stddev_product = stddev_pop(start) * stddev_pop(finish)
    return (
        match_quali_and_race_entries(race_results)
        .groupBy("circuit_key")
        .agg(
            count_distinct("season_id", "race_id").alias("meetings"),
            count("*").alias("pairs"),
            avg(F.abs(places_gained())).alias("mean_change"),
            try_divide(covar_pop(start, finish), stddev_product).alias("correlation"),
            count_if(start == 1).alias("poles"),
            avg(when(start == 1, (finish == 1).cast("int"))).alias("pole_win_rate"),
        )
    )
