"""Cluster tracks by mean position change and failure rate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from lapledger.plans.results.entries import ABSENT, NOT_CLASSIFIED
from lapledger.runtime import run_with_metrics, run_concurrently, stage

MIN_FINISHES = 20
NUM_CLUSTERS = 4
# k-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3

_FEATURE_COLUMNS = ("mean_change", "failure_rate")


def compute_track_features(
    entries: DataFrame, min_finishes: int = MIN_FINISHES
) -> DataFrame:
    """Compute the mean absolute grid-to-finish position change and the failure rate per track.

    Tracks with fewer than `min_finishes` finishes are excluded.
    """
    return (
        entries.filter(col("race_status") != ABSENT)
        .groupBy("track_code")
        .agg(
            avg(F.abs("grid_gain")).alias("mean_change"),
            avg((col("race_status") == NOT_CLASSIFIED).cast("int")).alias(
                "failure_rate"
            ),
            count("grid_gain").alias("finishes"),
        )
        .filter(col("finishes") >= min_finishes)
        .drop("finishes")
    )


def cluster(features: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a `cluster` column by running k-means on the standardised features."""
    feature_stats = {
        feature: array(avg(feature), stddev_pop(feature))
        for feature in _FEATURE_COLUMNS
    }
    tracks, metrics = run_with_metrics(
        stage, features, tracks=count("*"), **feature_stats
    )
    if not metrics["tracks"]:
        return tracks.withColumn("cluster", lit(0))

    standardised = []
    for feature in _FEATURE_COLUMNS:
        mean, stddev = metrics[feature]
        standardised.append((col(feature) - mean) / stddev if stddev else lit(0.0))
    training_df = tracks.withColumn("features", array_to_vector(array(*standardised)))

    estimators = [
        KMeans(k=num_clusters, seed=seed, predictionCol="cluster")
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        tracks.sparkSession,
        *[partial(estimator.fit, training_df) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_df).drop("features")
