import random

import numpy as np
import pytest

from lapledger.llm import queries
from lapledger.llm.co_training import CoTrainingConfig, FeatureViews, co_train
from lapledger.llm.logistic import LinearModel, platt_calibrate, fit_logistic, sigmoid
from lapledger.llm.quality_views import VIEW_TYPE, build_document_views
from tests.llm import samples

LABELS_SCHEMA = "doc_id bigint, quality int"
PAGES_SCHEMA = "doc_id bigint, url string, html string"
VIEWS_SCHEMA = (
    f"doc_id bigint, lot double, text_view {VIEW_TYPE}, metadata_view {VIEW_TYPE}"
)


def test_fit_and_calibration_recover_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(5, (1, 3), size=(20_000, 2))
    true_model = LinearModel(np.array([2.0, -0.5]), -7.0)
    labels = (
        rng.random(len(features)) < sigmoid(true_model.log_odds(features))
    ).astype(int)
    overconfident_model = LinearModel(5 * true_model.weights, 0.0)
    for model in (
        fit_logistic(features, labels, np.ones(len(labels)), ridge=1),
        platt_calibrate(overconfident_model, features, labels),
    ):
        assert [*model.weights, model.intercept] == pytest.approx(
            [2, -0.5, -7], rel=0.06
        )


def test_co_training_improves_weak_view_with_few_labels(spark):
    rng = np.random.default_rng(1)
    y_true = rng.integers(2, size=3_000)
    signs = 2 * y_true[:, None] - 1
    weak_features = 0.2 * signs + rng.normal(size=(len(y_true), 100))
    strong_features = 1.2 * signs + rng.normal(size=(len(y_true), 2))
    both_views = [
        [(features, []) for features in view.tolist()]
        for view in (weak_features, strong_features)
    ]
    rows = zip(range(len(y_true)), rng.random(len(y_true)).tolist(), *both_views)
    views = FeatureViews.split(spark.createDataFrame(list(rows), VIEWS_SCHEMA))
    labels = spark.createDataFrame(list(enumerate(y_true[:60].tolist())), LABELS_SCHEMA)

    def train_and_evaluate(config):
        model = co_train(views, labels, settings=config)
        result = model.score(views).toArrow().sort_by("doc_id")
        columns = ("text_score", "metadata_score", "score")
        return model, [
            ((result[name].to_numpy() >= 0.5) == y_true).mean() for name in columns
        ]

    _, (baseline_accuracy, _, _) = train_and_evaluate(CoTrainingConfig(exchanges=0))
    model, (text_accuracy, metadata_accuracy, both_views) = train_and_evaluate(
        CoTrainingConfig(nominations=200, pseudo_weight=20)
    )
    assert (
        model.received["text_view"] == 3 * 2 * 200
        and model.received["metadata_view"] > 0
    )
    assert 1 - text_accuracy < 0.6 * (1 - baseline_accuracy)
    assert both_views > max(text_accuracy, metadata_accuracy)


def fit_reference_model(features, targets, penalties, sample_weight=1):
    """Fit dense logistic regression by Newton's method (full Hessian); return a log-odds function."""
    design = np.c_[features, np.ones(len(features))]
    penalty = np.diag([*penalties, 1e-3])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probs = sigmoid(design @ coefficients)
        gradient = (
            design.T @ (sample_weight * (probs - targets)) + penalty @ coefficients
        )
        hessian = design.T * (sample_weight * probs * (1 - probs)) @ design + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return lambda rows: rows @ coefficients[:-1] + coefficients[-1]


def test_co_training_round_matches_dense_reference(spark):
    rng = np.random.default_rng(2)
    y_true = rng.integers(2, size=400)
    sampling_keys = rng.random(400)
    dense_features = rng.normal(size=(2, 400)) + 1.5 * y_true
    buckets = rng.integers(6, size=(2, 400)) + 3 * y_true
    labelled_ids = np.array(
        sorted(range(90), key=lambda i: (y_true[i], sampling_keys[i]))
    )
    calibration_ids = labelled_ids[1::3]
    train_ids = np.delete(labelled_ids, np.s_[1::3])
    class_counts = np.bincount(y_true[labelled_ids])
    unlabelled_ids = np.arange(90, 400)
    prior_log_odds = np.log((class_counts[1] + 1) / (class_counts[0] + 1))

    def compute_log_odds(
        view, pseudo_ids=labelled_ids[:0], pseudo_labels=labelled_ids[:0]
    ):
        row_ids = np.r_[train_ids, pseudo_ids]
        targets = np.r_[y_true[train_ids], pseudo_labels]
        pseudo_weights = (
            0.25
            * np.bincount(y_true[train_ids])[pseudo_labels]
            / np.bincount(pseudo_labels)[pseudo_labels]
        )
        scaled = (
            dense_features[view] - dense_features[view, row_ids].mean()
        ) / dense_features[view, row_ids].std()
        features = np.c_[scaled, np.eye(9)[buckets[view]]]
        sample_weight = np.r_[np.ones(len(train_ids)), np.minimum(pseudo_weights, 1)]
        logits = fit_reference_model(
            features[row_ids], targets, [3] + [1] * 9, sample_weight
        )(features)
        logits = (logits[:, None] - logits[calibration_ids].mean()) / logits[
            calibration_ids
        ].std()
        n_neg, n_pos = np.bincount(y_true[calibration_ids])
        smoothed_targets = np.where(
            y_true[calibration_ids], (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)
        )
        return fit_reference_model(logits[calibration_ids], smoothed_targets, [0.1])(
            logits
        )

    expected = -prior_log_odds
    for teacher, student in ((0, 1), (1, 0)):
        teacher_log_odds = compute_log_odds(teacher)
        confident_ids = unlabelled_ids[
            np.abs(teacher_log_odds[unlabelled_ids]) >= np.log(9)
        ]
        expected = expected + compute_log_odds(
            student, confident_ids, (teacher_log_odds[confident_ids] > 0).astype(int)
        )

    both_views = [
        zip(dense_features[i, :, None].tolist(), buckets[i, :, None].tolist())
        for i in (0, 1)
    ]
    views = FeatureViews.split(
        spark.createDataFrame(
            list(zip(range(400), sampling_keys.tolist(), *both_views)), VIEWS_SCHEMA
        )
    )
    labels = spark.createDataFrame(list(enumerate(y_true[:90].tolist())), LABELS_SCHEMA)
    model = co_train(
        views, labels, settings=CoTrainingConfig(exchanges=1, bucket_ridges=(1.0,))
    )
    scores = model.score(views).toArrow().sort_by("doc_id")["score"].to_numpy()
    assert min(model.received.values()) > 20
    assert scores == pytest.approx(sigmoid(expected), abs=0.02)


@pytest.mark.parametrize("telling", ["text_score", "metadata_score"])
def test_high_cardinality_words_or_hosts_alone_predict_quality(spark, telling):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(4_000)]
    y_true = [rng.randrange(2) for _ in range(11_000)]
    text_is_predictive = telling == "text_score"
    # Synthetic words and hosts. In the predictive view, half occur only in high-quality documents.
    texts = [
        " ".join(
            rng.choices(
                vocabulary[label::2] if text_is_predictive else vocabulary, k=20
            )
        )
        for label in y_true
    ]
    hosts = [
        rng.choice(vocabulary if text_is_predictive else vocabulary[label:2_000:2])
        for label in y_true
    ]
    pages = [(i, f"https://{host}.example/", "") for i, host in enumerate(hosts)]
    docs = samples.documents(spark, enumerate(texts))
    views = build_document_views(docs, spark.createDataFrame(pages, PAGES_SCHEMA))
    labels = spark.createDataFrame(list(enumerate(y_true[:9_000])), LABELS_SCHEMA)
    model = co_train(views, labels, settings=CoTrainingConfig(exchanges=1))
    result = model.score(views).toArrow().sort_by("doc_id")[9_000:]
    for column in (telling, "score"):
        assert np.mean((result[column].to_numpy() >= 0.5) == y_true[9_000:]) > 0.93


@pytest.fixture(scope="module")
def odd_views(spark):
    texts = [*samples.EDGE_CASE_TEXTS, samples.generate_prose(1, words=800_000)]
    rows = [*enumerate(texts), (None, "no id", None), *[(50, "a repeated row")] * 2]
    # Synthetic pages, two of which share a doc_id.
    pages = [
        (5, "https://a.example/5", "<title>ONE!!</title>"),
        (5, "not an address %", "<title></title>"),
        (6, None, None),
        (None, "http://b.example/", ""),
    ]
    docs = samples.documents(spark, rows)
    pages = spark.createDataFrame(pages, PAGES_SCHEMA)
    return build_document_views(*map(samples.with_clashing_columns, (docs, pages)))


def test_each_edge_case_row_is_scored_once(spark, odd_views):
    label_rows = [
        (0, 0),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (6, 1),
        (12, 1),
        (99, 1),
    ]
    model = co_train(odd_views, spark.createDataFrame(label_rows, LABELS_SCHEMA))
    result = model.score(odd_views).collect()
    assert len(result) == len(samples.EDGE_CASE_TEXTS) + 4
    assert all(0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in result)
    assert len({row for row in result if row.doc_id == 50}) == 1


@pytest.mark.parametrize("marks, score", [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_is_constant_with_fewer_than_two_classes(spark, odd_views, marks, score):
    result = co_train(odd_views, spark.createDataFrame(marks, LABELS_SCHEMA)).score(
        odd_views
    )
    assert {round(row.score, 9) for row in result.collect()} == {score}


def test_empty_input_returns_no_rows(spark):
    views = build_document_views(
        samples.documents(spark, []), spark.createDataFrame([], PAGES_SCHEMA)
    )
    assert (
        co_train(views, spark.createDataFrame([], LABELS_SCHEMA)).score(views).collect()
        == []
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result = queries.quality_scores(spark, data_dir).collect()
    labels = {
        row["doc_id"]: row["quality"] for row in samples.read_rows(data_dir, "labels")
    }
    held_out_rows = [row for row in result if row.held_out and row.doc_id in labels]
    assert len(result) == len(samples.read_rows(data_dir, "documents"))
    assert np.mean([row.kept for row in held_out_rows if labels[row.doc_id]]) > 0.99
    assert np.mean([row.kept for row in held_out_rows if not labels[row.doc_id]]) < 0.08
    assert (
        np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.015
    )
