"""Shared prediction utilities: time-based holdout, target encoding and model fitting.

Models are trained on rows with a non-null `label`. Held-out rows are never labeled, so their
outcomes cannot leak into features or coefficients.
"""

import logging
from collections.abc import Iterable, Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from lapledger.operators.joins import LookupTable
from lapledger.runtime import run_with_metrics, stage

logger = logging.getLogger(__name__)

NUM_FOLDS = 5
_L2_PENALTY = 1e-4


def hold_out_last_year(
    rows: DataFrame, is_eligible: Column, label: Column
) -> DataFrame:
    """Flag the latest year of eligible rows as `held_out` and add `label` to the earlier ones.

    If the eligible rows span only one year, there is no training data and nothing is held out.
    """
    eligible_year = when(is_eligible, col("year"))
    staged_df, year_range = run_with_metrics(
        stage, rows, first=F.min(eligible_year), last=F.max(eligible_year)
    )
    holdout_year = lit(
        year_range["last"] if year_range["first"] != year_range["last"] else None
    )
    return staged_df.withColumns(
        {
            "held_out": eligible_year == holdout_year,
            "label": when(eligible_year < holdout_year, label.cast("double")),
        }
    )


def history(rows: DataFrame, key: str, target: Column, prior_weight: int) -> DataFrame:
    """Compute `past_<key>`, the out-of-fold mean of `target`, smoothed towards 0 by `prior_weight`.

    Returns one row per key and `fold`. Excluding each fold from its own mean prevents target
    leakage, which would make the model overfit to this feature.
    """
    fold_stats_df = rows.groupBy(key, "fold").agg(
        zeroifnull(F.sum(target)).alias("total"), count(target).alias("seen")
    )
    out_of_fold_sum, out_of_fold_count = (
        F.sum(column).over(Window.partitionBy(key)) - col(column)
        for column in ("total", "seen")
    )
    return fold_stats_df.select(
        key,
        "fold",
        (out_of_fold_sum / (out_of_fold_count + prior_weight)).alias(f"past_{key}"),
    )


def fold(*keys: str) -> Column:
    """Hash training rows into stable folds. Unlabeled rows get fold -1 and so use all history."""
    return when(col("label").isNull(), -1).otherwise(
        pmod(xxhash64(*keys), lit(NUM_FOLDS))
    )


def with_features(rows: DataFrame, feature_dfs: Iterable[DataFrame]) -> DataFrame:
    """Left join feature tables, each consisting of join keys followed by one feature column."""
    joined_df = rows
    for feature_df in feature_dfs:
        joined_df = LookupTable(feature_df, feature_df.columns[:-1], asked=rows).join(
            joined_df, "left"
        )
    return joined_df


def regress(rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Fit a linear regression and return the held-out rows with a `prediction` column."""
    rows, label_stats = _prepare_training_data(rows, features)
    prediction = lit(label_stats["mean"])
    if label_stats["differ"]:
        estimator = LinearRegression(regParam=label_stats["ridge"], solver="normal")
        prediction = _linear_score(
            estimator.fit(_assemble_training_examples(rows, features)), features
        )
    return rows.filter("held_out").withColumn("prediction", prediction)


def classify(rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Fit a logistic regression and return the held-out rows with a `probability` column."""
    rows, label_stats = _prepare_training_data(rows, features)
    probability = lit(label_stats["mean"])
    if label_stats["differ"]:
        estimator = LogisticRegression(regParam=label_stats["ridge"], tol=1e-4)
        log_odds = _linear_score(
            estimator.fit(_assemble_training_examples(rows, features)), features
        )
        probability = 1 / (1 + exp(-log_odds))
    return rows.filter("held_out").withColumn("probability", probability)


def _prepare_training_data(
    rows: DataFrame, features: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    """Return the staged feature DataFrame and its label statistics.

    There is no minimum training set size; regularization decreases as the row count grows. Fitting
    is skipped only if no two labels differ. The prediction is then that label, or 0 if none exist.
    """
    dataset_df = rows.filter(col("held_out") | col("label").isNotNull())
    staged_df, label_stats = run_with_metrics(
        stage,
        dataset_df.withColumns(
            {name: value.cast("double") for name, value in features.items()}
        ),
        mean=zeroifnull(avg("label")),
        differ=F.min("label") < F.max("label"),
        ridge=_L2_PENALTY + 1 / (count("label") + 1),
    )
    if not label_stats["differ"]:
        logger.warning(
            "no two training labels differ, so every prediction is %s",
            label_stats["mean"],
        )
    return staged_df, label_stats


def _assemble_training_examples(
    rows: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    vector = array_to_vector(array(*features))
    return rows.dropna(subset="label").select("label", vector.alias("features"))


def _linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Iterable[str]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = [weight * col(name) for name, weight in zip(features, weights)]
    return sum(terms, lit(model.intercept))
