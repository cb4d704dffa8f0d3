"""Token counting for a unigram model, using the Viterbi algorithm over a trie of pre-tokens.

The best segmentation of a prefix does not depend on what follows it. Each task therefore builds a
trie of a batch's distinct pre-tokens and computes one forward score per node, regardless of how
many words share the prefix or how often they occur. A text's token count is the sum of its terminal
nodes' counts. No shuffle is needed, and tokens are never materialized.
"""

from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from lapledger.llm.batches import map_texts, lengths_to_run_ids, flatten_utf8

UNKNOWN_PENALTY = 10.0
_SCORE_SCALE = 2**20
_SPACE, _LINE_FEED = b" \n"


def token_count(text: Column, scores: Mapping[str, float]) -> Column:
    """Count the tokens in the most likely segmentation of `text` into the pieces in `scores`.

    As in SentencePiece, a space is prepended, and out-of-vocabulary characters fall back to one
    token per byte. Pieces never cross the start of a run of spaces or a line feed. Ties go to the
    segmentation with the fewest tokens. Null or empty text has zero tokens. Rows are counted
    independently, without truncating texts or words, so duplicate rows and other columns have no
    effect. Empty input produces empty output.
    """
    prefixed_text = when(text != "", concat(lit(" "), text))
    return map_texts(prefixed_text, UnigramModel(scores).count, "bigint")


class Trie(NamedTuple):
    """A trie with nodes numbered breadth-first from root 0. `levels` holds the level offsets."""

    parent: np.ndarray
    byte: np.ndarray
    levels: np.ndarray
    terminal: np.ndarray


def build_trie(words: pa.Array) -> Trie:
    """Build a trie from non-empty words, sorting them so that common prefixes are adjacent."""
    order = pc.sort_indices(words).to_numpy()
    content, offsets = flatten_utf8(words.take(order))
    starts, lengths = offsets[:-1], np.diff(offsets)
    word_ids = lengths_to_run_ids(lengths)
    positions = np.arange(len(content))
    depth = positions - starts[word_ids]

    prev_lengths = np.r_[0, lengths[:-1]][word_ids]
    matches_prev = (depth < prev_lengths) & (
        content == content[positions - prev_lengths]
    )
    prefix_lengths = np.minimum.reduceat(
        np.where(matches_prev, len(content), depth), starts
    )

    # Bytes past the common prefix create new nodes. The rest reuse the last node on their level.
    level_order = np.argsort(
        depth.astype(np.min_scalar_type(lengths.max())), kind="stable"
    )
    is_new_node = (depth >= prefix_lengths[word_ids])[level_order]
    node_ids = np.empty(len(content), np.int32)
    node_ids[level_order] = np.cumsum(is_new_node)
    node_positions = level_order[is_new_node]

    terminal = np.empty(len(words), np.int32)
    terminal[order] = node_ids[offsets[1:] - 1]
    return Trie(
        parent=np.r_[
            0, np.where(depth[node_positions] > 0, node_ids[node_positions - 1], 0)
        ],
        byte=np.r_[0, content[node_positions]],
        levels=np.cumsum(np.r_[1, np.bincount(depth[node_positions])]),
        terminal=terminal,
    )


class UnigramModel:
    """A unigram vocabulary, stored in reverse so pieces can be matched from a node up to the root.

    Costs are complex numbers: the real part is the negated fixed-point score and the imaginary part
    is the token count. Sums are exact, and NumPy's minimum compares by score, then by count.
    """

    def __init__(self, scores: Mapping[str, float]):
        unk_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        is_continuation = range(0x80, 0xC0).__contains__
        vocab = {
            bytes([byte]): 0.0 if is_continuation(byte) else unk_score
            for byte in range(256)
        }
        vocab |= {piece.encode(): score for piece, score in scores.items()}

        # This ordering makes the transition keys below increase with their target state.
        suffixes = {piece[start:] for piece in vocab for start in range(len(piece) + 1)}
        suffixes = sorted(suffixes, key=lambda suffix: (len(suffix), suffix[::-1]))
        state_ids = {suffix: i for i, suffix in enumerate(suffixes)}
        self._keys = np.array(
            [-1, *(256 * state_ids[suffix[1:]] + suffix[0] for suffix in suffixes[1:])]
        )
        self._is_piece = np.array([suffix in vocab for suffix in suffixes])
        self._costs = (
            np.round([-_SCORE_SCALE * vocab.get(suffix, 0.0) for suffix in suffixes])
            + 1j
        )

    def count(self, texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = _pre_tokenize(texts)
        cumulative_counts = np.zeros(len(pre_tokens) + 1, np.int64)
        if len(pre_tokens):
            encoded = pre_tokens.dictionary_encode()
            trie = build_trie(encoded.dictionary)
            terminal_counts = self._forward_costs(trie)[trie.terminal].imag.astype(
                np.int64
            )
            cumulative_counts[1:] = np.cumsum(
                terminal_counts[encoded.indices.to_numpy()]
            )
        return pa.array(np.diff(cumulative_counts[offsets]))

    def _forward_costs(self, trie: Trie) -> np.ndarray:
        """Compute the minimum segmentation cost of each node's prefix, level by level."""
        ends, starts, states = self._matches(trie)
        offsets = np.r_[0, np.cumsum(np.bincount(ends))]
        best_costs = np.zeros(len(trie.parent), complex)
        for low, high in pairwise(trie.levels):
            matches = slice(offsets[low], offsets[high])
            path_costs = best_costs[starts[matches]] + self._costs[states[matches]]
            best_costs[low:high] = np.minimum.reduceat(
                path_costs, offsets[low:high] - offsets[low]
            )
        return best_costs

    def _matches(self, trie: Trie) -> np.ndarray:
        """Return the end node, start node and state of every piece matching a path in the trie."""
        ends = starts = np.arange(1, len(trie.parent))
        states, match_chunks = np.zeros_like(ends), []
        while len(ends):
            keys = 256 * states + trie.byte[starts]
            states = np.searchsorted(self._keys, keys, side="right") - 1
            has_transition = self._keys[states] == keys
            starts = trie.parent[starts]
            is_match = has_transition & self._is_piece[states]
            is_active = has_transition & (starts > 0)
            match_chunks.append(
                np.array([ends[is_match], starts[is_match], states[is_match]], np.int32)
            )
            ends = ends[is_active]
            starts = starts[is_active]
            states = states[is_active]
        matches = np.concatenate(match_chunks, axis=1)
        return matches[:, np.argsort(matches[0], kind="stable")]


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens as zero-copy byte views, and each text's offsets into that array."""
    content, offsets = flatten_utf8(texts)
    is_space = content == _SPACE
    is_line_feed = content == _LINE_FEED
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_line_feed[1:] | is_line_feed[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
    pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return pre_tokens, np.searchsorted(boundaries, offsets)
