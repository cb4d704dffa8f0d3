import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapledger.llm import queries
from lapledger.llm.chat import format_chats
from lapledger.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_sequences,
    place,
)
from lapledger.llm.tables import read_table
from lapledger.llm.vocabularies import BYTE_LEVEL_BPE_FILE, TextEncoder, vocabulary_path
from tests.compare import collect_sorted_rows
from tests.llm import samples


def load_tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(BYTE_LEVEL_BPE_FILE)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(vocabulary_path(BYTE_LEVEL_BPE_FILE))


@pytest.fixture(scope="module")
def encode(encoder):
    return encoder.load()


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def group_and_validate_sequences(limits, pieces):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        segments = sequences[piece.sequence_id]
        assert piece.offset == sum(segment.length for segment in segments)
        segments.append(piece)
        assert (
            piece.offset + piece.length <= limits.tokens
            and len(segments) <= limits.segments
        )
    return sequences


@settings(max_examples=300, deadline=None)
@given(text=st.text() | st.text(" \n\t\u00a0'sStl1é."))
def test_fast_encoder_matches_tokenizer(tokenizer, encode, text):
    assert encode(text).tolist() == encode_text(tokenizer, text)


def test_encoder_falls_back_for_unsupported_texts_and_vocabularies(tokenizer, encode):
    padded_text = " " * 1_100_000 + "end"
    assert encode(padded_text).tolist() == encode_text(tokenizer, padded_text)
    vocab_file = "word_bpe_49k.json"
    text = samples.generate_prose(1).title()
    ids = TextEncoder(vocabulary_path(vocab_file)).load()(text)
    assert ids.tolist() == encode_text(load_tokenizer(vocab_file), text)


def test_heuristic_pairs_pieces_with_complementary_demands():
    # Packing by token count alone would pair the two pieces without loss tokens,
    # leaving the other two in separate sequences.
    demands = np.array([(5, 1, 0), (5, 1, 0), (4, 1, 4), (4, 1, 4)])
    sequence_ids, offsets = place(
        demands, SequenceLimits(tokens=10, segments=4, loss_tokens=5)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [4, 4, 0, 0])


def test_segment_limit_is_enforced_for_small_pieces():
    sequence_ids, _ = place(np.ones((7, 3), int), SequenceLimits(tokens=10, segments=3))
    assert sequence_ids.tolist() == [0, 0, 0, 1, 1, 1, 2]


def test_every_token_of_edge_case_rows_is_packed_exactly_once(
    spark, tokenizer, encoder
):
    texts = [*samples.EDGE_CASE_TEXTS, samples.generate_prose(1, words=30_000)]
    rows = [*enumerate(texts), (None, "no id", None), *[(99, "a repeated row")] * 40]
    docs = samples.with_clashing_columns(samples.documents(spark, rows))
    limits = SequenceLimits(tokens=64, segments=5, loss_tokens=64)
    packed = pack_sequences(docs, encoder, limits, pool_pieces=16)
    pieces = packed.collect()
    group_and_validate_sequences(limits, pieces)

    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array([*encode_text(tokenizer, text), 1], "<u4")
        for start in range(0, len(ids), 64):
            expected.append(
                (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            )
    actual = [
        (piece.doc_id, piece.start, piece.example_tokens, piece.token_ids)
        for piece in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert collect_sorted_rows(
        pack_sequences(docs, encoder, limits, pool_pieces=16)
    ) == collect_sorted_rows(packed)


def test_packing_is_stable_under_repartition_coalesce_and_union(spark, encoder):
    rows = [(i, samples.generate_prose(i, words=5 + i % 30)) for i in range(200)] + [
        (7, "copy")
    ] * 120
    docs = samples.documents(spark, rows)
    limits = SequenceLimits(tokens=128)
    packed = pack_sequences(docs, encoder, limits, pool_pieces=32)
    pieces = collect_sorted_rows(packed)
    group_and_validate_sequences(limits, packed.coalesce(1).collect())
    assert collect_sorted_rows(packed.coalesce(1)) == pieces
    assert collect_sorted_rows(packed.union(packed)) == sorted(pieces * 2)
    assert (
        collect_sorted_rows(
            pack_sequences(docs.repartition(3), encoder, limits, pool_pieces=32)
        )
        == pieces
    )

    duplicates = [piece for piece in packed.collect() if piece.example_tokens == 2]
    assert Counter(piece.sequence_id % 10 for piece in duplicates) == dict.fromkeys(
        range(10), 12
    )


def test_conversation_packing_respects_token_segment_and_loss_limits(
    spark, data_root, tokenizer, encoder
):
    chats = format_chats(read_table(spark, f"{data_root}/sf0.01", "conversations"))
    limits = SequenceLimits(tokens=2048, segments=3, loss_tokens=1000)
    packed = pack_sequences(chats, encoder, limits, "conv_id", "loss_spans")
    pieces = packed.collect()
    sequences = group_and_validate_sequences(limits, pieces)

    loss_token_ids = defaultdict(list)
    assistant_texts = defaultdict(str)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids, mask = np.frombuffer(piece.token_ids, "<u4"), np.frombuffer(
            piece.loss_mask, bool
        )
        loss_token_ids[piece.conv_id] += ids[mask].tolist()
    turns = samples.read_rows(f"{data_root}/sf0.01", "conversations")
    for turn in sorted(turns, key=lambda turn: turn["turn"]):
        assistant_texts[turn["conv_id"]] += turn["text"] * (turn["role"] == "assistant")
    assert {
        conv_id: tokenizer.decode(ids) for conv_id, ids in loss_token_ids.items()
    } == assistant_texts

    assembled = assemble_sequences(packed, pad_id=7).collect()
    assert len(assembled) == len(sequences)
    for row in assembled:
        segments = sequences[row.sequence_id]
        token_bytes = b"".join(piece.token_ids for piece in segments)
        assert row.segment_lengths == [piece.length for piece in segments]
        assert row.token_ids == token_bytes + b"\7\0\0\0" * (
            2048 - len(token_bytes) // 4
        )
        assert (
            sum(row.loss_mask) == sum(piece.loss_tokens for piece in segments) <= 1000
        )


def test_empty_input_returns_no_sequences(spark, encoder):
    assert (
        assemble_sequences(
            pack_sequences(samples.documents(spark, []), encoder)
        ).collect()
        == []
    )


def test_query_packs_all_tokens_with_low_padding(spark, data_root, tokenizer):
    pieces = queries.packed_pieces(spark, f"{data_root}/sf0.01").collect()
    expected = []
    for row in samples.read_rows(f"{data_root}/sf0.01", "documents"):
        ids = np.array([*encode_text(tokenizer, row["text"]), 1], "<u4")
        for start in range(0, len(ids), 2048):
            chunk = ids[start : start + 2048]
            expected.append(
                (row["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            )
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    min_sequences = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert (
        len(group_and_validate_sequences(SequenceLimits(), pieces))
        <= 1.01 * min_sequences
    )
