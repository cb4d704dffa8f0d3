"""Tests for the toxicity classifier. The insults are synthetic test data."""

import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lapledger.llm import queries, toxicity
from lapledger.llm.sampling import majority_vote_labels
from tests.llm import samples

INSULTS = ["numbskull", "blockhead", "nincompoop"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed, insults):
    return " ".join(
        [samples.generate_prose(seed), *random.Random(seed).choices(insults, k=3)]
    )


def score_texts(spark, model, texts, score_field="score"):
    docs = samples.with_clashing_columns(
        samples.documents(spark, [(None, text) for text in texts])
    )
    return np.array(
        [
            row[0]
            for row in docs.select(model.assess(col("text"))[score_field]).collect()
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            (
                generate_toxic_text(i, INSULTS)
                if i % 4 == 0
                else samples.generate_prose(i)
            ),
        )
        for i in range(400)
    ]
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(400)], LABELS_SCHEMA
    )
    return toxicity.train(
        samples.with_clashing_columns(samples.documents(spark, rows)), labels
    )


def test_flags_unseen_misspellings_but_not_clean_texts(spark, model):
    misspellings = ["numbskul", "BLOKHEAD!", "nincomp00p"]
    assert (
        score_texts(
            spark,
            model,
            [generate_toxic_text(-seed, misspellings) for seed in range(500, 540)],
        ).min()
        > 0.5
    )
    assert (
        score_texts(
            spark, model, [samples.generate_prose(seed) for seed in range(500, 540)]
        ).max()
        < 0.5
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    text_with_toxic_suffix = (
        samples.generate_prose(1, words=700_000) + " numbskull" * 40_000
    )
    scores = score_texts(
        spark,
        model,
        [*samples.EDGE_CASE_TEXTS, text_with_toxic_suffix, *samples.EDGE_CASE_TEXTS],
    )
    n_edge_cases = len(samples.EDGE_CASE_TEXTS)
    assert ((scores >= 0) & (scores <= 1)).all() and (
        scores[:n_edge_cases] == scores[-n_edge_cases:]
    ).all()
    assert scores[0] == scores[1] < 0.5 < scores[n_edge_cases]


def test_clean_text_does_not_dilute_passage_score(spark, model):
    clean = samples.generate_prose(1, words=20_000)
    toxic = " ".join(generate_toxic_text(seed, INSULTS) for seed in range(500, 512))
    scores = score_texts(
        spark, model, [f"{clean} {clean}", f"{clean} {toxic} {clean}"], "passage_score"
    )
    assert scores[0] < 0.5 < scores[1]


def compute_reference_score(model, words):
    """Compute the softmax score by naively averaging the embeddings of all subwords."""
    embedding_by_bucket = dict(zip(model.buckets, model.embeddings))
    normalized = [word.lower().strip(string.punctuation) for word in words]
    _, buckets = toxicity.hash_subwords(
        pa.array(normalized, pa.string()), model.settings
    )
    ngram_counts = [
        max(len(word) + 3 - size, 0)
        for word in normalized
        for size in model.settings.gram_lengths
    ]
    assert len(buckets) == len(words) + sum(ngram_counts)
    mean_embedding = np.mean(
        [
            embedding_by_bucket.get(bucket, 0 * model.embeddings[0])
            for bucket in buckets
        ],
        axis=0,
    )
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_document_and_max_passage_scores_match_reference(spark, model):
    spam = samples.generate_prose(2, words=270) + " number" * 6
    texts = [
        "The end.",
        samples.generate_prose(1),
        spam,
        samples.generate_prose(3, words=280) + " Numbskull! é",
    ]
    doc_scores, max_passage_scores = [], []
    for words in map(str.split, texts):
        passages = [words[start : start + 256] for start in range(len(words) - 255)]
        doc_scores.append(compute_reference_score(model, words))
        max_passage_scores.append(
            max(
                compute_reference_score(model, passage)
                for passage in [words, *passages]
            )
        )
    repeated = [f"{text} " * 9 for text in texts]
    assert score_texts(spark, model, texts + repeated) == pytest.approx(
        doc_scores * 2, rel=1e-3
    )
    assert score_texts(spark, model, texts, "passage_score") == pytest.approx(
        max_passage_scores, rel=1e-3
    )


def test_gradient_backpropagation_is_transpose_of_averaging():
    texts = pa.array([samples.generate_prose(1), "", "é 😀", samples.generate_prose(2)])
    bags = toxicity.SubwordBags(texts, toxicity.ToxicityConfig())
    rng = np.random.default_rng(0)
    per_bucket = rng.normal(size=len(bags.renumber(2)))
    per_text = rng.normal(size=len(texts))
    assert bags.average(per_bucket) @ per_text == pytest.approx(
        per_bucket @ bags.spread(per_text)
    )


def test_training_sample_is_bounded_and_skips_unusable_labels(spark):
    rows = [(i, "x" * 100) for i in range(100)] + [
        (i, "y") for i in range(100, 200)
    ] * 2
    docs = samples.documents(
        spark, [*rows, (None, "no id"), (200, "tied"), (201, "no label")]
    )
    label_rows = [(i, int(i >= 100)) for i in range(201)] + [
        (200, 0),
        (201, None),
        (None, 1),
    ]
    config = toxicity.ToxicityConfig(rows_per_class=20, bytes_per_class=500)
    resolved_labels_df = majority_vote_labels(
        spark.createDataFrame(label_rows, LABELS_SCHEMA), "toxic"
    )
    texts, labels = toxicity.collect_training_sample(docs, resolved_labels_df, config)
    assert resolved_labels_df.count() == 200
    assert texts.to_pylist() == ["x" * 100] * 5 + ["y"] * 20
    assert labels.tolist() == [0] * 5 + [1] * 20


@pytest.mark.parametrize(
    "marks, side", [([], 0), ([(1, 0)], -1), ([(1, 1), (2, 1)], 1)]
)
def test_training_handles_fewer_than_two_classes(spark, marks, side):
    docs = samples.documents(spark, [(1, None), (2, "some words")])
    fitted_model = toxicity.train(docs, spark.createDataFrame(marks, LABELS_SCHEMA))
    assert (
        np.sign(score_texts(spark, fitted_model, [None, "some words"]).round(9) - 0.5)
        == side
    ).all()
    assert len(score_texts(spark, fitted_model, [])) == 0


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.5)
    predictions_by_label = {0: [], 1: []}
    for label in samples.read_rows(data_dir, "labels"):
        if result[label["doc_id"]].held_out:
            predictions_by_label[label["toxic"]].append(
                result[label["doc_id"]].predicted
            )
    assert (
        np.mean(predictions_by_label[1]) > 0.9
        and np.mean(predictions_by_label[0]) < 0.01
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path, query):
    data_dir = f"{data_root}/sf0.001"
    for name in ("documents", "pages"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    flip_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - {0}, {0}) AS {0}"
    spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", flip_label_expr.format("quality"), flip_label_expr.format("toxic")
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
        query(spark, data_dir).collect()
    )
