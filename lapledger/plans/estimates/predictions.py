"""Predictions for the latest year from models trained on earlier years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log,
    when,
    zeroifnull,
)

from lapledger.functions.scoring import PODIUM_PLACES
from lapledger.plans.championship.progression import (
    build_championship_rounds,
    compute_round_scores,
)
from lapledger.plans.estimates.learning import (
    classify,
    fold,
    history,
    hold_out_last_year,
    regress,
    with_features,
)
from lapledger.plans.results.entries import (
    ABSENT,
    CLASSIFIED,
    ENTRY_KEY,
    NOT_CLASSIFIED,
)

# Smoothing per target-encoded column: the entry count at which the observed mean has 50% weight.
_PRIOR_ROWS = {"driver_code": 20, "constructor_code": 20, "track_code": 60}


def race_positions(entries_df: DataFrame) -> DataFrame:
    """Predict finishing positions from start position, season pace and past position changes."""
    quali_position = col("quali_position")
    dataset_df = _split(entries_df, quali_position.isNotNull(), col("race_position"))
    dataset_df = with_features(
        dataset_df,
        [
            *_build_pace_tables(dataset_df),
            *_build_history_tables(dataset_df, col("label") - quali_position),
        ],
    )
    features = {
        "qualified": quali_position,
        "started": _start_position(),
        "field": col("field_size"),
        "own_pace": col("driver_pace"),
        "car_pace": col("team_pace"),
        **_history_features(),
    }
    return regress(dataset_df, features).select(
        *ENTRY_KEY,
        "quali_position",
        "race_position",
        greatest("prediction", lit(1.0)).alias("predicted_position"),
    )


def predict_podium_probabilities(entries_df: DataFrame) -> DataFrame:
    """Predict post-qualifying podium probabilities from start position and season pace."""
    is_podium = coalesce(col("race_position") <= PODIUM_PLACES, lit(False))
    is_eligible = col("quali_position").isNotNull() & (col("race_status") != ABSENT)
    features = {
        "qualified": log("quali_position"),
        "started": log(_start_position()),
        "places_back": _start_position(),
        "own_pace": col("driver_pace"),
        "car_pace": col("team_pace"),
    }
    dataset_df = _split(entries_df, is_eligible, is_podium)
    predictions_df = classify(
        with_features(dataset_df, _build_pace_tables(dataset_df)), features
    )
    return predictions_df.select(*ENTRY_KEY, is_podium.alias("podium"), "probability")


def predict_retirement_risks(entries_df: DataFrame) -> DataFrame:
    """Predict the risk of not being classified from past team, track and driver retirements."""
    status = col("race_status")
    is_retired = status == NOT_CLASSIFIED
    dataset_df = _split(entries_df, status.isin(CLASSIFIED, NOT_CLASSIFIED), is_retired)
    (base_rate,) = dataset_df.agg(zeroifnull(avg("label"))).first()
    dataset_df = with_features(
        dataset_df, _build_history_tables(dataset_df, col("label") - base_rate)
    )
    predictions_df = classify(dataset_df, _history_features())
    return predictions_df.select(*ENTRY_KEY, is_retired.alias("retired"), "probability")


def final_points(race_results: DataFrame) -> DataFrame:
    """Forecast each driver's final points from the first half of the season.

    The model predicts points per remaining race. It regresses unusually high or low first-half
    scores towards the pace implied by the driver's finishing positions.
    """
    season_years_df = race_results.groupBy("season_id").agg(F.max("year").alias("year"))
    half_rounds = col("half")
    half_points = col("half_points")
    is_first_half = col("round_no") <= half_rounds
    driver_stats_df = (
        compute_round_scores(build_championship_rounds(race_results))
        .withColumn("half", floor(col("rounds") / 2))
        .groupBy("season_id", "driver_id", "rounds", "half")
        .agg(
            F.sum(when(is_first_half, col("round_points"))).alias("half_points"),
            F.sum("round_points").alias("final_points"),
            count_if(is_first_half).alias("finishes"),
            avg(when(is_first_half, col("position"))).alias("mean_position"),
        )
        .filter(col("finishes") > 0)
        .join(season_years_df, "season_id")
    )
    rounds_left = col("rounds") - half_rounds
    dataset_df = hold_out_last_year(
        driver_stats_df, lit(True), (col("final_points") - half_points) / rounds_left
    )
    features = {
        "rate": half_points / half_rounds,
        "rate_when_finishing": half_points / col("finishes"),
        "rate_if_few_races": half_points / half_rounds / half_rounds,
        "few_races": 1 / half_rounds,
        "finish_share": col("finishes") / half_rounds,
        "pace": log("mean_position"),
    }
    forecast = half_points + rounds_left * greatest("prediction", lit(0.0))
    return regress(dataset_df, features).select(
        "season_id",
        "driver_id",
        "half_points",
        "final_points",
        forecast.alias("predicted_points"),
    )


def _start_position() -> Column:
    """Return the grid position, or the qualifying position if it is null or out of range."""
    grid_position = col("starting_grid")
    return when(
        grid_position.between(1, 2 * col("field_size")), grid_position
    ).otherwise(col("quali_position"))


def _split(entries_df: DataFrame, is_eligible: Column, label: Column) -> DataFrame:
    return hold_out_last_year(entries_df, is_eligible, label).withColumn(
        "fold", fold(*ENTRY_KEY)
    )


def _build_pace_tables(entries_df: DataFrame) -> list[DataFrame]:
    """Build field size, driver pace and team pace feature tables from qualifying results only."""
    aggregations = {
        "track_code": count("quali_position").alias("field_size"),
        "driver_code": avg("quali_position").alias("driver_pace"),
        "constructor_code": avg("quali_position").alias("team_pace"),
    }
    return [
        entries_df.groupBy("season_id", key).agg(agg_expr)
        for key, agg_expr in aggregations.items()
    ]


def _build_history_tables(df: DataFrame, target: Column) -> list[DataFrame]:
    return [
        history(df, key, target, prior_weight)
        for key, prior_weight in _PRIOR_ROWS.items()
    ]


def _history_features() -> dict[str, Column]:
    return {f"past_{key}": col(f"past_{key}") for key in _PRIOR_ROWS}
