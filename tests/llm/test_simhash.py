import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lapledger.llm import queries
from lapledger.llm.simhash import (
    PigeonringSearch,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import collect_sorted_rows
from tests.llm import samples
from tests.llm.brute_force import find_connected_components


def compute_reference_simhash(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


def test_every_three_bit_difference_has_matching_key_and_viable_chain():
    search = PigeonringSearch()
    key_masks = search.key_masks()
    chain_masks = search.chain_masks().tolist()
    for bits in combinations(range(64), 3):
        difference = sum(1 << bit for bit in bits)
        assert any(
            all(
                (difference & mask).bit_count() <= i
                for i, mask in enumerate(chain_masks[start])
            )
            for start, key_mask in key_masks
            if not difference & key_mask
        )


@pytest.mark.parametrize(
    "search",
    [
        PigeonringSearch(),
        PigeonringSearch(tile_rows=7),
        PigeonringSearch(1, 64),
        PigeonringSearch(6, 1, 20),
        PigeonringSearch(0),
    ],
    ids=str,
)
def test_connected_components_match_all_pairs_comparison(spark, search):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(20)] + [0, 2**63, 2**64 - 1]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(1, 7)))
        values.append(rng.choice(values[:1] * 50 + values) ^ flip_mask)
    signed = np.unique(np.array(values, np.uint64).view(np.int64))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed.tolist()], "fingerprint bigint"
    )

    expected = within_hamming_distance(signed.view(np.uint64), search.max_distance)
    actual = np.eye(len(signed)) > 0
    for edge in search.links(fingerprints_df).collect():
        src, dst = np.searchsorted(signed, edge)
        actual[src, dst] = actual[dst, src] = True
    assert find_connected_components(signed, actual) == find_connected_components(
        signed, expected
    )


def test_edge_count_is_linear_in_dense_group_size(spark):
    search = PigeonringSearch()
    dense_df = spark.range(512).toDF("fingerprint")
    assert search.links(dense_df).count() < 512 * len(search.key_masks())


def test_edge_case_and_long_texts_match_reference_simhash(spark):
    texts = [
        *samples.EDGE_CASE_TEXTS,
        "four words tie here",
        samples.generate_prose(1, words=150_000),
    ]
    result = collect_sorted_rows(
        find_near_duplicate_groups(samples.documents(spark, enumerate(texts)))
    )
    expected = [compute_reference_simhash(text) for text in texts]
    assert [row[1] % 2**64 for row in result] == expected
    assert [row[2] for row in result] == find_connected_components(
        range(len(texts)), within_hamming_distance(expected, 3)
    )
    assert [row[2] for row in result[:8]] == [0, 0, 0, 0, 0, 5, 6, 6]


def test_deduplication_keeps_exactly_one_row_per_group(spark, as_if_huge):
    text_a, text_b, text_c = (
        samples.generate_prose(seed, words=3_000) for seed in range(3)
    )
    rows = [(5, text_a)] * 30 + [
        (7, text_a + " more"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
    ] * 2
    docs = samples.with_clashing_columns(samples.documents(spark, rows))
    with as_if_huge():
        deduped_df = drop_near_duplicates(docs)
        groups = collect_sorted_rows(
            find_near_duplicate_groups(docs).drop("fingerprint")
        )
        assert deduped_df.columns == docs.columns
        # Expect two shuffles: one for the rows and one for the keys to keep.
        assert (
            len(
                re.findall(
                    r"hashpartitioning\(\D*document",
                    samples.get_executed_plan(deduped_df),
                )
            )
            == 2
        )
        assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
            (None, text_c),
            *sorted([(5, text_a), (5, text_b)]),
        ]
    assert groups == [(None, None)] * 2 + [(None, 5)] * 2 + [(5, 5)] * 32 + [(7, 5)] * 2


def test_empty_input_returns_no_rows(spark):
    docs = samples.documents(spark, [])
    assert (
        find_near_duplicate_groups(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    docs = sorted(
        samples.read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    ids, fingerprints = zip(
        *[(row["doc_id"], compute_reference_simhash(row["text"])) for row in docs]
    )
    component_ids = find_connected_components(
        ids, within_hamming_distance(fingerprints, 3)
    )
    assert len(set(component_ids)) < len(ids)
    expected = list(
        zip(ids, [f"{value:016x}" for value in fingerprints], component_ids)
    )
    assert collect_sorted_rows(queries.simhash_duplicates(spark, data_dir)) == expected
