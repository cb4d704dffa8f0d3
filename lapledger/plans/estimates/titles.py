"""Monte Carlo simulation of mid-season title probabilities.

Each trial samples the remaining rounds with replacement from the first half of the season. Sampling
is hash-based, so results are deterministic. A trial is computed within one row from arrays of the
contenders' points, so per-trial rows are never joined, sorted or shuffled. Seasons with more rounds
and contenders have their trials distributed across more tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_remove,
    array_sort,
    ceil,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lapledger.operators.joins import join_lookup
from lapledger.plans.championship.progression import (
    build_championship_rounds,
    compute_round_scores,
)
from lapledger.runtime import get_shuffle_partitions, stage

# Enough trials to limit the standard error of each probability to 0.013.
TRIALS = 1_500
_SUMS_PER_BLOCK = 2**22
_DRIVER = ["season_id", "driver_id"]


def simulate_title_probabilities(
    race_results: DataFrame, trials: int = TRIALS
) -> DataFrame:
    """Estimate each driver's title probability, splitting tied trials equally among the leaders."""
    rounds_df = build_championship_rounds(race_results)
    scores_df = stage(
        compute_round_scores(rounds_df.filter("round_no <= rounds div 2"))
    )
    standings_df = stage(_compute_halfway_standings(scores_df))

    max_points = array_max("totals")
    num_winners = size("totals") - size(array_remove("totals", max_points))
    titles_df = (
        _simulate_final_totals(
            _collect_first_half_scores(scores_df, standings_df.filter("can_win")),
            trials,
        )
        .withColumns(
            {"top": max_points, "share": (1 / num_winners).cast("decimal(18, 17)")}
        )
        .select("*", posexplode("totals").alias("index", "total"))
        .filter("total = top")
        .groupBy("season_id", get("contenders", "index").alias("driver_id"))
        .agg(F.sum("share").cast("double").alias("titles"))
    )
    probability = (zeroifnull("titles") / trials).alias("title_chance")
    # Use a sort-merge join: these tables compress so well that Spark would broadcast millions
    # of rows.
    joined_df = standings_df.join(titles_df.hint("merge"), _DRIVER, "left")
    return joined_df.select(*_DRIVER, "half_points", "rounds_left", probability)


def _collect_first_half_scores(
    scores_df: DataFrame, contenders_df: DataFrame
) -> DataFrame:
    """Collect aligned arrays of `contenders`, `half_points` and per-round `gains` by season."""
    points_entry = when(col("round_points") > 0, struct("driver_id", "round_points"))
    season_rounds_df = (
        scores_df.groupBy("season_id", "rounds", "round_no")
        .agg(map_from_entries(collect_list(points_entry)).alias("points"))
        .groupBy("season_id", "rounds")
        .agg(collect_list(struct("round_no", "points")).alias("played"))
    )
    season_contenders_df = contenders_df.groupBy("season_id").agg(
        collect_list(struct("driver_id", "half_points")).alias("field")
    )
    contenders = col("field")

    def get_contender_points(round_scores: Column) -> Column:
        return transform(
            contenders.driver_id,
            lambda driver_id: zeroifnull(round_scores.points[driver_id]),
        )

    sorted_rounds = array_sort(
        "played", lambda left, right: (left.round_no - right.round_no).cast("int")
    )
    return season_rounds_df.join(
        season_contenders_df.hint("merge"), "season_id"
    ).select(
        "season_id",
        "rounds",
        contenders.driver_id.alias("contenders"),
        contenders.half_points.alias("half_points"),
        transform(sorted_rounds, get_contender_points).alias("gains"),
    )


def _simulate_final_totals(seasons_df: DataFrame, trials: int) -> DataFrame:
    """Return one row per season and trial with the simulated final `totals` of its `contenders`."""
    half_rounds = size("gains").cast("long")
    first_trial = col("first")
    trials_per_block = ceil(_SUMS_PER_BLOCK / (half_rounds * size("contenders"))).cast(
        "int"
    )
    trial_ids = sequence(
        first_trial, least(first_trial + trials_per_block - 1, lit(trials))
    )

    def add_sampled_round(acc: Column, round_no: Column) -> Column:
        sample_index = pmod(xxhash64("season_id", round_no, "trial"), half_rounds).cast(
            "int"
        )
        return zip_with(
            acc, get("gains", sample_index), lambda total, points: total + points
        )

    totals = aggregate(
        sequence(half_rounds + 1, "rounds"), "half_points", add_sampled_round
    )
    return (
        seasons_df.withColumn(
            "first", explode(sequence(lit(1), lit(trials), trials_per_block))
        )
        .repartition(
            get_shuffle_partitions(seasons_df.sparkSession), "season_id", "first"
        )
        .withColumn("trial", explode(trial_ids))
        # The explode stops the optimizer from recomputing the trial for each reference to `totals`.
        .select("season_id", "contenders", explode(array(totals)).alias("totals"))
    )


def _compute_halfway_standings(scores_df: DataFrame) -> DataFrame:
    """Compute mid-season standings with a `can_win` flag.

    A driver can win if repeating their best score in every remaining round would at least match
    the leader's current points.
    """
    rounds_left = ceil(col("rounds") / 2).alias("rounds_left")
    standings_df = scores_df.groupBy(*_DRIVER, rounds_left).agg(
        F.sum("round_points").alias("half_points"),
        F.max("round_points").alias("best_round"),
    )
    leader_points_df = standings_df.groupBy("season_id").agg(
        F.max("half_points").alias("top")
    )
    return join_lookup(standings_df, leader_points_df, ["season_id"]).selectExpr(
        "*", "half_points + rounds_left * best_round >= top AS can_win"
    )
