"""A semi-supervised quality classifier, co-trained on few labels and many unlabelled documents.

Based on Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998). One
classifier uses text features and the other uses metadata. In each round, both score all unlabelled
documents, and the confident predictions of one become pseudo-labels for the other. Each view is
calibrated on held-out true labels, and the final score sums the evidence from both.

The views are separate tables. Only row ids, labels and scores are exchanged between them, so their
features are never shuffled.
"""

import logging
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    exp,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
    zeroifnull,
)

from lapledger.llm.logistic import LinearModel, platt_calibrate, fit_logistic, log_loss
from lapledger.llm.sampling import majority_vote_labels, bounded_sample, uniform_hash
from lapledger.operators.joins import LookupTable
from lapledger.operators.keyed import union_with_label
from lapledger.runtime import stage

logger = logging.getLogger(__name__)

_CALIBRATION_INTERVAL = 3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Sample limits and thresholds for co-training.

    The classifiers are fitted on at most `labelled_rows` true labels, plus `nominations`
    pseudo-labels per class and round, sampled from all of the other view's confident predictions.
    A prediction is confident if its calibrated probability reaches `confidence` and its odds are at
    least `min_evidence` times the prior odds. The total weight of a class's pseudo-labels is capped
    at `pseudo_weight` times that of its true labels, so they cannot skew the class balance or
    outweigh the true labels.

    Each sample is truncated after the row that brings it to `sample_buckets` non-zero buckets. Each
    view selects the `bucket_ridges` value that performs best on a held-out fold of its labels.
    """

    labelled_rows: int = 9_000
    exchanges: int = 3
    nominations: int = 500
    confidence: float = 0.9
    min_evidence: float = 2.0
    pseudo_weight: float = 0.25
    sample_buckets: int = 4_000_000
    ridge: float = 3.0
    bucket_ridges: tuple[float, ...] = (3.0, 0.1, 0.003)


class FeatureViews(NamedTuple):
    """Two staged tables of the same documents: a unique `row`, `doc_id`, `lot` and `features`."""

    text_view: DataFrame
    metadata_view: DataFrame

    @classmethod
    def split(cls, rows: DataFrame) -> Self:
        """Build both views from a table with one feature column named after each view."""
        numbered = stage(rows.withColumn("row", monotonically_increasing_id()))
        shared_columns = "row", "doc_id", "lot"
        return cls(
            *[
                numbered.selectExpr(*shared_columns, f"{view} AS features")
                for view in cls._fields
            ]
        )


class QualityModel(NamedTuple):
    """A calibrated classifier per view, the prior log odds, and each view's pseudo-label count."""

    classifiers: dict[str, LinearModel]
    prior: float
    received: dict[str, int]

    def score(self, views: FeatureViews) -> DataFrame:
        """Return each row's `doc_id`, combined and per-view quality probabilities, and `kept` flag.

        All rows are scored, including duplicates and rows with nulls. Scores >= 0.5 are kept.
        """
        text, metadata = (
            rows.select(
                "row", "doc_id", _predict_log_odds(self.classifiers[view]).alias(view)
            )
            for view, rows in views._asdict().items()
        )
        combined_log_odds = col("text_view") + col("metadata_view") - self.prior
        return text.join(metadata.drop("doc_id"), "row").select(
            "doc_id",
            _sigmoid(combined_log_odds).alias("score"),
            (combined_log_odds >= 0).alias("kept"),
            _sigmoid(col("text_view")).alias("text_score"),
            _sigmoid(col("metadata_view")).alias("metadata_score"),
        )


def co_train(
    views: FeatureViews,
    labels: DataFrame,
    label: str = "quality",
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Fit both classifiers on views from `build_document_views`, given 0/1 `labels` for a subset.

    A document's label is chosen by majority vote. Documents with a null id, or with null or tied
    labels, are unlabelled. Duplicate rows are each counted. With no labels every score is 0.5, and
    with a single class all scores are biased towards that class.
    """
    tables = views._asdict()
    ids = views.text_view.drop("features")
    rows = stage(
        LookupTable(majority_vote_labels(labels, label), ["doc_id"], asked=ids).join(
            ids, "left"
        )
    )
    labelled = rows.dropna(subset="label")
    unlabelled = rows.filter("label IS NULL").drop("label")
    seed_set = stage(bounded_sample(labelled, col("lot"), settings.labelled_rows))
    n_negative, n_positive = seed_set.agg(
        *[count_if(col("label") == value) for value in (0, 1)]
    ).first()
    prior = float(np.log((n_positive + 1) / (n_negative + 1)))
    if not (n_negative and n_positive):
        logger.warning(
            "the quality labels hold fewer than two classes, so scores are constant"
        )
        constant_model = LinearModel(np.zeros(1), prior)
        return QualityModel(
            dict.fromkeys(tables, constant_model), prior, dict.fromkeys(tables, 0)
        )

    learners = {
        view: _ViewLearner(
            _collect_sample_features(tables[view], seed_set, settings), settings
        )
        for view in tables
    }
    for round_index in range(settings.exchanges):
        predictions = {
            student: _predict_confident_labels(
                tables[teacher], learners[teacher].classifier, prior, settings
            )
            for teacher, student in zip(tables, reversed(tables))
        }
        candidates = stage(
            union_with_label("pupil", predictions).join(unlabelled, "row")
        )
        sample_key = uniform_hash(lit(round_index), "lot")
        sampled = stage(
            bounded_sample(
                candidates, sample_key, settings.nominations, ["pupil", "label"]
            )
        )
        for view, learner in learners.items():
            learner.learn(
                _collect_sample_features(
                    tables[view], sampled.filter(col("pupil") == view), settings
                )
            )
    return QualityModel(
        {view: learner.classifier for view, learner in learners.items()},
        prior,
        {view: learner.received for view, learner in learners.items()},
    )


class _ViewLearner:
    """Holds one view's labelled and pseudo-labelled rows and its latest calibrated classifier."""

    def __init__(self, seed_set: pa.Table, settings: CoTrainingConfig):
        seed_set = seed_set.sort_by([("label", "ascending"), ("lot", "ascending")])
        features = seed_set["features"].combine_chunks()
        labels = seed_set["label"].to_numpy()
        # The rows are sorted by label, so the train/holdout split is stratified.
        is_holdout = np.arange(len(labels)) % _CALIBRATION_INTERVAL == 1
        self._calibration = holdout, holdout_labels = (
            features.filter(is_holdout),
            labels[is_holdout],
        )
        self._features = features.filter(~is_holdout)
        self._labels = labels[~is_holdout]
        self._true_counts = np.bincount(self._labels, minlength=2)
        self._settings, self.received = settings, 0
        self._bucket_ridge, self.classifier = min(
            ((ridge, self._fit(ridge)) for ridge in settings.bucket_ridges),
            key=lambda candidate: log_loss(
                candidate[1].log_odds(holdout), holdout_labels
            ).sum(),
        )

    def learn(self, pseudo_labelled: pa.Table) -> None:
        if len(pseudo_labelled):
            new_features = (
                pseudo_labelled["features"].combine_chunks().cast(self._features.type)
            )
            self._features = pa.concat_arrays([self._features, new_features])
            self._labels = np.r_[self._labels, pseudo_labelled["label"].to_numpy()]
            self.received += len(pseudo_labelled)
            self.classifier = self._fit(self._bucket_ridge)

    def _fit(self, bucket_ridge: float) -> LinearModel:
        pseudo_labels = self._labels[self._true_counts.sum() :]
        weight_caps = self._settings.pseudo_weight * self._true_counts
        class_weights = np.minimum(
            1, weight_caps / np.maximum(np.bincount(pseudo_labels, minlength=2), 1)
        )
        sample_weights = np.r_[
            np.ones(self._true_counts.sum()), class_weights[pseudo_labels]
        ]
        ridges = self._settings.ridge, bucket_ridge
        model = fit_logistic(self._features, self._labels, sample_weights, *ridges)
        return platt_calibrate(model, *self._calibration)


def _collect_sample_features(
    view: DataFrame, sample: DataFrame, settings: CoTrainingConfig
) -> pa.Table:
    """Collect the features and labels of a bounded sample, up to the `sample_buckets` limit."""
    rows = view.join(broadcast(sample.select("row", "label")), "row")
    window = Window.partitionBy(isnull("lot")).orderBy("lot")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    buckets_used = zeroifnull(F.sum(size("features.buckets")).over(preceding))
    limited = rows.withColumn("spent", buckets_used).filter(
        col("spent") < settings.sample_buckets
    )
    return limited.select("lot", "label", "features").toArrow().sort_by("lot")


def _predict_confident_labels(
    view: DataFrame, classifier: LinearModel, prior: float, settings: CoTrainingConfig
) -> DataFrame:
    """Return the predicted `label` for each `row` that meets the confidence thresholds."""
    confidence_logit = np.log(settings.confidence / (1 - settings.confidence))
    margin = np.log(settings.min_evidence)
    low = float(min(-confidence_logit, prior - margin))
    high = float(max(confidence_logit, prior + margin))
    log_odds = col("odds")
    scored = stage(view.select("row", _predict_log_odds(classifier).alias("odds")))
    label = when(log_odds >= high, 1).when(log_odds <= low, 0)
    return scored.select("row", label.alias("label")).dropna()


def _predict_log_odds(classifier: LinearModel) -> Column:
    return arrow_udf(lambda batch: pa.array(classifier.log_odds(batch)), "double")(
        "features"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
