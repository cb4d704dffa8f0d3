import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lapledger.llm import queries, sql
from lapledger.llm.collocations import (
    CollocationConfig,
    association_score,
    find_collocations,
)
from lapledger.llm.pair_tiles import Tiling, count_phrases, count_tile
from lapledger.runtime import SLICE_ROWS_SETTING
from tests.compare import assert_same_table, collect_sorted_rows
from tests.llm import samples
from tests.plans import explain_plan, setting


def brute_force_collocations(rows, max_words, min_count):
    counts_by_lang = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, max_words + 1):
                shifted = [words[start:] for start in range(size)]
                counts_by_lang["und" if lang is None else lang].update(zip(*shifted))
    for lang, counts in sorted(counts_by_lang.items()):
        total_words = sum(count for ngram, count in counts.items() if len(ngram) == 1)
        scored = []
        candidates = {
            ngram: count
            for ngram, count in counts.items()
            if len(ngram) > 1 and count >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram, count in candidates.items()
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + 1)
            if end - start < len(ngram) and 2 * count >= counts[ngram[start:end]]
        }
        for ngram in candidates.keys() - subsumed:
            split_counts = [
                (counts[ngram[:split]], counts[ngram[split:]])
                for split in range(1, len(ngram))
            ]
            scores = [
                10**6 * counts[ngram] ** 2 // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    -min(scores),
                    -counts[ngram],
                    " ".join(ngram),
                    split_counts[np.argmin(scores)],
                )
            )
        for rank, (neg_score, neg_count, phrase, split_counts) in enumerate(
            sorted(scored), 1
        ):
            yield lang, rank, phrase, -neg_count, *split_counts, total_words, -neg_score


def table(spark, rows):
    doc_rows = [
        (i % 50 or None, text, lang, None, None) for i, (text, lang) in enumerate(rows)
    ]
    return samples.with_clashing_columns(
        spark.createDataFrame(doc_rows, samples.DOCUMENTS_SCHEMA)
    )


word_ids = st.integers(1, 4) | st.integers(1, 2**31 - 1)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(*[word_ids] * 4), max_size=60),
    st.integers(2, 4),
    st.integers(1, 4),
)
def test_dense_and_sparse_tile_counts_match_counter(phrases, n_words, min_count):
    ids = np.array(phrases, np.int32).reshape(-1, 4)[:, :n_words]
    indices, counts = count_phrases(ids.T, np.full(len(ids), 2), min_count)
    doubled_counts = Counter(phrase[:n_words] for phrase in phrases * 2)
    expected = sorted(item for item in doubled_counts.items() if item[1] >= min_count)
    assert sorted(zip(map(tuple, ids[indices].tolist()), counts)) == expected


def test_skewed_pair_is_spread_across_tiles_and_counted_exactly():
    ids = np.random.default_rng(0).integers(3, 20_000, size=(3, 90_000))
    ids[:2, ::3] = [[1], [2]]
    upper_bounds = np.sort(ids.ravel())[ids.size // 20 - 1 :: ids.size // 20]
    tiles = defaultdict(list)
    for block in np.split(ids, 3, axis=1):
        for row in Tiling(upper_bounds).entries(block).to_batches(1):
            tiles[row["tile"][0].as_py()].append(row)
    assert (
        max(sum(row["counts"].nbytes for row in rows) for rows in tiles.values())
        < 4 * 1_500
    )

    actual = [
        row for rows in tiles.values() for row in count_tile(rows, 3, 2, 9).to_pylist()
    ]
    expected = [
        item for item in Counter(map(tuple, ids.T.tolist())).items() if item[1] >= 2
    ]
    assert sorted((tuple(row["ids"]), row["f"]) for row in actual) == sorted(expected)


def test_collocations_match_hand_computed_example(spark):
    rows = [
        ("New York city. new\tyork CITY, new york; new. york\nHot dog hot dog", None)
    ]
    assert collect_sorted_rows(
        find_collocations(table(spark, rows), CollocationConfig(min_count=2))
    ) == [
        ("und", 1, "hot dog", 2, 2, 2, 14, 1_000_000),
        ("und", 2, "new york city", 2, 4, 2, 14, 500_000),
    ]


def test_edge_cases_ties_and_long_texts_match_brute_force_across_tiles(spark):
    rng = random.Random(0)
    words = [*"a B b É é 😀 a\x01 c d e f g h i".split(" "), ".", "\r", "\t"]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    texts = [
        " ".join(rng.choices(words, weights, k=size)) for size in [60] * 90 + [150_000]
    ]
    rows = [(text, rng.choice(["en", "", "und", None])) for text in texts]
    # IDs wrap around, so the "fr" rows have the same IDs and texts as the "de" rows.
    rows += [(text, lang) for lang in ("de", "fr") for text in texts[:50]]
    rows += [(text, "odd") for text in samples.EDGE_CASE_TEXTS] * 3
    config = CollocationConfig(
        max_words=4, min_count=3, block_bytes=20_000, tile_phrases=2_000
    )
    assert collect_sorted_rows(find_collocations(table(spark, rows), config)) == list(
        brute_force_collocations(rows, 4, 3)
    )


def test_duplicate_rows_spanning_blocks_are_each_counted_once(spark):
    rows = [(7, "Hot dog stand, hot tea")] * 900 + [
        (i, samples.generate_prose(i)) for i in range(40)
    ]
    result = find_collocations(
        samples.documents(spark, rows),
        CollocationConfig(min_count=3, block_bytes=9_000),
    )
    assert collect_sorted_rows(result) == list(
        brute_force_collocations([(text, "en") for _, text in rows], 3, 3)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15 - 1, 10**15, 10**15),
        (10**15,) * 3,
        (3 * 10**12, 9 * 10**12, 10**13 + 1),
    ]
    df = spark.createDataFrame(counts, "a bigint, l bigint, r bigint")
    scores = [
        row[0] for row in df.select(association_score(*map(col, df.columns))).collect()
    ]
    assert scores == [
        10**6 * count * count // (left * right) for count, left, right in counts
    ]


@pytest.mark.parametrize("rows", [[], [("too rare to count", "en"), (None, None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert find_collocations(table(spark, rows)).collect() == []


def test_query_matches_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = queries.top_collocations(spark, data_dir).toArrow()
    assert len(result) > 1_000
    assert_same_table(result, samples.run_sql(data_dir, sql.TOP_COLLOCATIONS))


def test_top_k_is_exact_without_ranking_all_phrases(spark):
    # Each score is shared by two phrases, so the top-3 cutoff splits a tie.
    rows = [(f"a{i} b{i}. " * 2 + f"a{i}. " * (i // 2), "en") for i in range(1_000)]
    rows.append(("hot dog, hot dog", None))
    with setting(spark, SLICE_ROWS_SETTING, "100"):
        result = find_collocations(
            table(spark, rows), CollocationConfig(min_count=2), top=3
        )
    assert "_cuts" not in explain_plan(result)
    assert collect_sorted_rows(result) == [
        row for row in brute_force_collocations(rows, 3, 2) if row[1] <= 3
    ]
