from collections import Counter

import pytest

import corpus_pipeline
from lapledger.llm.tables import TABLE_SCHEMAS
from tests.llm import samples


def run_stages_separately(spark, docs, output_dir):
    results = {}
    for name, stage_fn in corpus_pipeline.STAGES:
        path = str(output_dir / name)
        stage_fn(
            spark, samples.with_clashing_columns(docs), str(output_dir)
        ).write.parquet(path)
        docs = spark.read.parquet(path)
        results[name] = docs.collect()
        assert name == "packing" or docs.dtypes == list(
            TABLE_SCHEMAS["documents"].items()
        )
    return results


def test_each_stage_applies_its_transformation(spark, tmp_path):
    footer = "\nall rights are reserved by the owner"
    long_line = samples.generate_prose(100, words=3_000, line_words=3_000)
    rows = [(i, samples.generate_prose(i) + footer, "ab"[i % 2]) for i in range(40)]
    rows += [
        (40, "buy $$$ now " * 40, "a"),
        (41, None, "a"),
        (42, long_line, "a"),
        (43, long_line + " again", "a"),
        rows[5],
    ]
    results = run_stages_separately(spark, samples.documents(spark, rows), tmp_path)
    ids = {
        name: sorted(row.doc_id for row in result) for name, result in results.items()
    }

    assert ids["quality_rules"] == ids["line_dedup"] == sorted([*range(40), 5, 42, 43])
    assert [row.doc_id for row in results["line_dedup"] if footer in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in results["line_dedup"])
    assert ids["simhash_near_dedup"] == [*range(40), 42]

    copy_counts = Counter(ids["source_mixing"])
    assert set(results["source_mixing"]) < set(results["simhash_near_dedup"])
    assert {copy_counts[i] for i in range(1, 40, 2)} == {2, 3}
    assert {copy_counts[i] for i in range(0, 40, 2)} <= {0, 1}
    assert (
        Counter(row.doc_id for row in results["packing"] if row.start == 0)
        == copy_counts
    )


GOOD = samples.generate_prose(1, words=84)
LONG = samples.generate_prose(2, words=120_000)
# Covers duplicate rows with a null ID and source, one ID with two texts, and a duplicated long text.
EDGE_CASE_ROWS = [
    (None, GOOD, None),
    (None, GOOD, None),
    (20, LONG),
    (20, GOOD),
    (21, LONG),
]
EDGE_CASE_ROWS += enumerate(samples.EDGE_CASE_TEXTS)


@pytest.fixture
def from_odd_rows(spark, tmp_path):
    docs = samples.with_clashing_columns(samples.documents(spark, EDGE_CASE_ROWS))
    return lambda stage_fn: stage_fn(spark, docs, str(tmp_path)).collect()


def test_quality_rules_evaluate_edge_case_rows_independently(from_odd_rows):
    filtered = from_odd_rows(corpus_pipeline.apply_quality_rules)
    assert Counter(row[:2] for row in filtered) == Counter(
        row[:2] for row in EDGE_CASE_ROWS[:5]
    )


def test_line_dedup_keeps_all_edge_case_rows(from_odd_rows):
    expected = [(None, ""), (None, ""), (20, LONG), (20, GOOD), (21, "")]
    expected += [(i, text or "") for i, text in enumerate(samples.EDGE_CASE_TEXTS)]
    cleaned = from_odd_rows(corpus_pipeline.dedup_lines)
    assert Counter(row[:2] for row in cleaned) == Counter(expected)
    assert all(row.n_chars == len(row.text) for row in cleaned)


def test_near_dedup_keeps_one_edge_case_row_per_group(from_odd_rows):
    deduplicated = from_odd_rows(corpus_pipeline.dedup_documents)
    assert sorted(row.doc_id for row in deduplicated) == [0, 5, 6, 8, 9, 10, 11, 20, 20]


def test_mixing_samples_edge_case_rows_without_truncation(from_odd_rows):
    copy_counts = Counter(row[:2] for row in from_odd_rows(corpus_pipeline.mix_sources))
    assert copy_counts.keys() <= {row[:2] for row in EDGE_CASE_ROWS}
    assert copy_counts.pop((None, GOOD)) == 2 * 3
    assert (
        copy_counts[20, LONG] == copy_counts[21, LONG] == max(copy_counts.values()) == 1
    )


def test_packing_includes_all_tokens_of_edge_case_rows(from_odd_rows):
    pieces = from_odd_rows(corpus_pipeline.pack_sequences)
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )
    assert {piece.doc_id for piece in pieces if piece.doc_tokens == 1} == {0, 1}
    assert max(piece.offset + piece.length for piece in pieces) == 2048


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert not any(
        run_stages_separately(spark, samples.documents(spark, []), tmp_path).values()
    )


def test_end_to_end_run_matches_stages_run_separately(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    expected = run_stages_separately(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), tmp_path
    )
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert pieces and sorted(row[:5] for row in pieces) == sorted(
        row[:5] for row in expected["packing"]
    )
