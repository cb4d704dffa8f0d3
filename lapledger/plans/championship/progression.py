"""Round-by-round championship points and standings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    min_by,
    posexplode,
    rank,
    row_number,
    sequence,
    when,
)

from lapledger.functions.scoring import POINTS_SCALE, points
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordered import lead_value, running_sum, ordered_scan
from lapledger.operators.rankings import ranked_list
from lapledger.runtime import stage


def build_championship_rounds(race_results: DataFrame) -> DataFrame:
    """Return the meetings with at least one finisher, numbered by date within each season.

    Adds `round_no`, the season's total `rounds`, and `finishers` as driver IDs. The meetings are
    staged so that the stored lists are decoded only once.
    """
    finishers = ranked_list(race_results, "race_positions").driver_id
    meetings = race_results.select(
        "season_id", "race_id", "date", finishers.alias("finishers")
    )
    numbered = ordered_scan(
        meetings.withColumn("was_raced", array_max("finishers").isNotNull()),
        ["season_id"],
        ["date", "race_id"],
        round_no=running_sum(col("was_raced").cast("int")),
    )
    completed_rounds = stage(numbered.filter("was_raced").drop("was_raced", "date"))
    round_counts = completed_rounds.groupBy("season_id").agg(count("*").alias("rounds"))
    return join_lookup(completed_rounds, round_counts, ["season_id"])


def compute_round_scores(
    rounds: DataFrame, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Compute each driver's `round_points` and best `position` for every round they finished."""
    position = col("index") + 1
    return (
        rounds.select("*", posexplode("finishers").alias("index", "driver_id"))
        .dropna(subset="driver_id")
        .groupBy("season_id", "driver_id", "round_no", "rounds")
        .agg(
            F.sum(points(position, scale)).alias("round_points"),
            F.min(position).alias("position"),
        )
    )


def compute_running_totals(
    rounds: DataFrame, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Compute each driver's cumulative `total_points` for every round from their first onward.

    Totals are forward-filled until the driver's next race, which covers missed rounds without a
    cross join of drivers and rounds.
    """
    raced_round = col("raced_in")
    totals = ordered_scan(
        compute_round_scores(rounds, scale).withColumnRenamed("round_no", "raced_in"),
        ["season_id", "driver_id"],
        ["raced_in"],
        total_points=running_sum(col("round_points")),
        next_race=lead_value(raced_round),
    )
    fill_end_round = coalesce(col("next_race") - 1, "rounds")
    return (
        totals.withColumn("round_no", explode(sequence(raced_round, fill_end_round)))
        .withColumn(
            "round_points",
            when(col("round_no") == raced_round, col("round_points")).otherwise(0),
        )
        .select(
            "season_id",
            "round_no",
            "driver_id",
            "rounds",
            "round_points",
            "total_points",
        )
    )


def compute_standings_by_round(
    rounds: DataFrame, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Rank drivers after every round. Drivers tied on points share a `standing`."""
    round_keys = ["season_id", "round_no"]
    points_window = Window.partitionBy(*round_keys).orderBy(desc("total_points"))
    return (
        compute_running_totals(rounds, scale)
        .join(rounds.select(*round_keys, "race_id"), round_keys)
        .select(
            *round_keys,
            "driver_id",
            "race_id",
            "round_points",
            "total_points",
            rank().over(points_window).cast("long").alias("standing"),
        )
    )


def find_title_deciding_rounds(
    rounds: DataFrame, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Find each season's first round after which the lead exceeds the points still available."""
    points_window = Window.partitionBy("season_id", "round_no").orderBy(
        desc("total_points")
    )
    runner_up_points = lead("total_points", default=0).over(points_window)
    leaders = (
        compute_running_totals(rounds, scale)
        .withColumns(
            {
                "place": row_number().over(points_window),
                "lead": col("total_points") - runner_up_points,
            }
        )
        .filter(col("place") == 1)
    )
    max_remaining_points = max(scale) * (col("rounds") - col("round_no"))
    decided_round = when(col("lead") > max_remaining_points, col("round_no"))
    return leaders.groupBy("season_id", "rounds").agg(
        F.min(decided_round).alias("decided_round"),
        min_by("driver_id", decided_round).alias("driver_id"),
        min_by("lead", decided_round).alias("lead_points"),
    )
