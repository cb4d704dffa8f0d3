import re
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers.models import Unigram

from lapledger.llm import queries
from lapledger.llm.token_counts import UnigramModel, build_trie, token_count
from lapledger.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    load_piece_scores,
    vocabulary_path,
)
from tests.compare import collect_sorted_rows
from tests.llm import samples


@pytest.fixture(scope="module")
def scores():
    return load_piece_scores(vocabulary_path(SENTENCEPIECE_FILE))


@pytest.fixture(scope="module")
def library_count(scores):
    """Return a reference token counter that runs the same model in `tokenizers` on unsplit text."""
    byte_fallback = [(f"<0x{byte:02X}>", min(scores.values())) for byte in range(256)]
    model = Unigram(
        [("<unk>", min(scores.values())), *scores.items(), *byte_fallback], 0, True
    )
    return lambda text: len(model.tokenize(" " + text)) if text else 0


def enumerate_segmentations(word, scores):
    """Yield the negated score and token count of every segmentation of a word."""
    if not word:
        yield 0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            for cost, n_tokens in enumerate_segmentations(word[end:], scores):
                yield cost - scores[word[:end]], n_tokens + 1


def test_trie_has_one_node_per_distinct_prefix():
    words = ["team", "to", "tea", "ten", "a", "teams"]
    trie = build_trie(pa.array(words))

    def get_prefix(node):
        return get_prefix(trie.parent[node]) + chr(trie.byte[node]) if node else ""

    prefixes = ["", "a", "t", "te", "to", "tea", "ten", "team", "teams"]
    assert [get_prefix(node) for node in range(len(trie.parent))] == prefixes
    assert [get_prefix(node) for node in trie.terminal] == words


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=4), st.integers(-4, -1), max_size=20
    ),
    st.lists(st.text("abé \n", max_size=12), min_size=1, max_size=6),
)
def test_counts_match_brute_force_segmentation(pieces, texts):
    scores = dict.fromkeys("abé \n", -2) | pieces
    expected = [
        sum(
            min(enumerate_segmentations(word, scores))[1]
            for word in re.findall(r"\n| +[^ \n]*|[^ \n]+", text)
        )
        for text in texts
    ]
    assert UnigramModel(scores).count(pa.array(texts)).to_pylist() == expected


def test_unigram_model_file_counts_match_sentencepiece(tmp_path):
    def encode_piece(piece, score, piece_type):
        """Serialize one vocabulary piece in the model file's protobuf format."""
        text = piece.encode()
        fields = (
            bytes([0x0A, len(text)])
            + text
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    # Synthetic vocabulary in which the longest piece is not the most likely segmentation.
    pieces = dict.fromkeys("▁ab", -3.5) | {
        "▁a": -1.25,
        "ba": -1.5,
        "▁aba": -9.0,
        "bb": -2.0,
    }
    normal_pieces = b"".join(
        encode_piece(piece, score, piece_type=1) for piece, score in pieces.items()
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(encode_piece("<unk>", 0, piece_type=2) + normal_pieces)

    texts = ["aba", "abba ab", "b a bab", "ababab bbb"]
    expected = map(
        len, sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts)
    )
    counts = UnigramModel(load_piece_scores(str(path))).count(
        pa.array([f" {text}" for text in texts])
    )
    assert counts.to_pylist() == list(expected)
    assert counts[0].as_py() == 2


def test_edge_case_and_long_texts_match_reference_tokenizer(
    spark, scores, library_count
):
    texts = [
        *samples.EDGE_CASE_TEXTS,
        "ab" * 50_000,
        samples.generate_prose(1, 800_000),
        *samples.EDGE_CASE_TEXTS,
    ]
    docs = samples.with_clashing_columns(
        samples.documents(spark, [(None, text) for text in texts])
    )
    counts = docs.coalesce(1).select(token_count(col("text"), scores))
    assert [row[0] for row in counts.collect()] == [
        library_count(text) for text in texts
    ]


def test_empty_input_returns_no_rows(spark, scores):
    assert (
        samples.documents(spark, []).select(token_count(col("text"), scores)).collect()
        == []
    )


def test_query_matches_reference_tokenizer(spark, data_root, library_count):
    docs = samples.read_rows(f"{data_root}/sf0.01", "documents")
    result = queries.token_counts(spark, f"{data_root}/sf0.01")
    counts = collect_sorted_rows(result)
    assert counts == sorted((row["doc_id"], library_count(row["text"])) for row in docs)
    assert "Exchange" not in samples.get_executed_plan(result)

    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(SENTENCEPIECE_FILE)
    )
    bpe_token_count = sum(len(bpe_tokenizer.encode(row["text"])) for row in docs)
    assert sum(count for _, count in counts) == pytest.approx(bpe_token_count, rel=0.1)
