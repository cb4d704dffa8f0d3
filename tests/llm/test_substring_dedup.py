import random
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import queries
from lapledger.llm.run_length_index import RunLengthIndex
from lapledger.llm.substring_dedup import PartitionSizes, remove_duplicate_substrings
from tests.compare import collect_sorted_rows
from tests.llm import samples


def brute_force_substring_dedup(rows, min_bytes):
    """Yield each row's ID, removed spans and remaining bytes by indexing every byte window."""
    ranked = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, text in sorted(ranked):
        for start in range(len(text) - min_bytes + 1):
            min_rank_by_window.setdefault(text[start : start + min_bytes], rank)
    for (doc_id, _), (rank, text) in zip(rows, ranked):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            if min_rank_by_window[text[start : start + min_bytes]] < rank:
                removed_mask[start : start + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, list(zip(boundaries[::2], boundaries[1::2])), kept_bytes


def assert_matches_brute_force(spark, rows, min_bytes, partition_sizes):
    result = remove_duplicate_substrings(
        samples.documents(spark, rows), min_bytes, partition_sizes
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, min_bytes), key=repr
    )


def build_index(fragments):
    content = np.frombuffer(b"".join(fragments), np.uint8)
    return RunLengthIndex(content, np.cumsum([0, *map(len, fragments)]))


byte_fragments = st.sampled_from(
    [b"\0", b"\xff", b"a", b"ab", b"abababababa", b"\0" * 9]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(byte_fragments, max_size=8).map(b"".join), min_size=1, max_size=5)
)
def test_index_runs_and_matching_statistics_match_naive_suffix_array(fragments):
    suffixes = [
        (text[start:], fragment_id, text[start - 1] + 1 if start else 0)
        for fragment_id, text in enumerate(fragments)
        for start in range(len(text) + 1)
    ]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    runs = [
        (symbol, list(run)[-1])
        for symbol, run in groupby(suffix_array, lambda i: suffixes[i][2])
    ]
    index = build_index(fragments)
    assert list(zip(index.run_symbols, index.run_end_samples)) == runs

    sources, lengths = index.matching_statistics(enough=20)
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        lcp_length = len(commonprefix([suffixes[prev_pos][0], suffixes[pos][0]]))
        assert lengths[pos] == min(lcp_length, 20) and (
            sources[pos] == prev_pos or not lcp_length
        )


def test_duplicate_texts_do_not_increase_run_count():
    text = samples.generate_prose(1).encode()
    assert len(build_index([text] * 200).run_starts) == len(
        build_index([text]).run_starts
    )


def test_removes_expected_spans_and_preserves_other_columns(spark):
    rows = [
        (1, "0123456789 0123456789"),
        (2, "<0123456|01234567|23456789 >"),
        (3, "ten bytes é"),
        (4, "ten bytes è"),
        (5, "0123"),
        (6, "4567"),
    ]
    docs = samples.with_clashing_columns(samples.documents(spark, rows))
    result = remove_duplicate_substrings(
        docs.withColumnRenamed("lot", "N_Bytes"), min_bytes=8
    )
    assert sorted(
        result.select("doc_id", "text", "n_bytes", "removed_spans").collect()
    ) == [
        (1, rows[0][1], 21, []),
        (2, "<0123456||>", 28, [(9, 17), (18, 27)]),
        (3, rows[2][1], 12, []),
        (4, "�", 12, [(0, 11)]),
        (5, "0123", 4, []),
        (6, "4567", 4, []),
    ]
    row = result.first()
    assert (
        row.row == row.spans == row["odd.name"] == "extra"
        and len(row) == len(docs.columns) + 3
    )


def test_edge_case_rows_and_long_texts_match_brute_force(spark):
    long_text = samples.generate_prose(1, words=60_000)
    shared_text = samples.generate_prose(2)
    rows = [
        *enumerate(samples.EDGE_CASE_TEXTS * 2),
        (40, long_text),
        (41, long_text[999:] + long_text[:999]),
    ]
    rows += [(50, shared_text), (50, shared_text), (50, f"also {shared_text}")]
    rows += [(-(2**63), "\0" * 99), (7, "\0" * 50)]
    rows += [
        (None, shared_text),
        *[(None, samples.generate_prose(3))] * 2,
        (60, "ab" * 50_000),
        (61, "ba" * 40),
    ]
    assert_matches_brute_force(spark, rows, 50, PartitionSizes(block_bytes=100_000))


@pytest.mark.parametrize("size", [8, 21, 50])
def test_passages_with_skewed_frequencies_match_brute_force(spark, size):
    rng = random.Random(size)
    passages = [
        samples.generate_prose(seed, words=rng.randint(3, 60)) for seed in range(150)
    ]
    weights = [1 / rank for rank in range(1, len(passages) + 1)]

    def sample_passage():
        (passage,) = rng.choices(passages, weights)
        return passage[rng.choice([0, 0, 5, 17]) :] + rng.choice(
            ["", "é", str(rng.random())]
        )

    rows = [
        (i, "".join(sample_passage() for _ in range(rng.randint(0, 4))))
        for i in range(400)
    ]
    small_sizes = PartitionSizes(
        9_000, index_bytes=4_000, fragment_windows=90, rare_anchor=3, crowded_anchor=40
    )
    assert_matches_brute_force(spark, rows, size, small_sizes)


def test_identical_rows_across_blocks_are_not_deduplicated_against_each_other(spark):
    text_a, text_b, text_c = (samples.generate_prose(seed) for seed in range(3))
    rows = [
        (1, text_a),
        *[(2, f"{text_a[:99]} {text_b}")] * 150,
        (3, text_b),
        *[(None, text_c)] * 90,
    ]
    assert_matches_brute_force(spark, rows, 50, PartitionSizes(block_bytes=9_000))


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(samples.documents(spark, [])).collect() == []


def test_query_matches_brute_force_and_scans_input_once(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = [
        (row["doc_id"], row["text"]) for row in samples.read_rows(data_dir, "documents")
    ]
    expected = []
    for doc_id, spans, kept_bytes in brute_force_substring_dedup(rows, 50):
        n_removed = sum(end - start for start, end in spans)
        digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + n_removed, n_removed, len(spans), digest)
        )
    result = queries.repeated_passages(spark, data_dir)
    assert collect_sorted_rows(result) == sorted(expected) and any(
        row[2] for row in expected
    )
    assert (
        samples.get_executed_plan(result).partition("Initial Plan")[0].count("FileScan")
        == 1
    )
