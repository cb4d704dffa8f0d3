"""Count phrases (n-grams) of frequency-ranked word ids using direct addressing.

Rarer words have higher ids, so most pairs fall in a small corner of the pair matrix. This dense
tile is counted with `bincount` on the flat cell index, without hashing or sorting. The sparse
remainder is counted by sorting its coordinates. Frequent pairs are then ranked like words, so a
longer phrase can be counted as a pair of (prefix rank, next word).
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapledger.llm.batches import changes, from_blobs, to_blobs

TILE_ENTRIES_SCHEMA = "words int, tile bigint, ids array<binary>, counts binary"
PHRASE_COUNTS_SCHEMA = "ids array<int>, f bigint"

# A dense count table is only worthwhile up to this many cells per entry.
_CELLS_PER_ENTRY = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def count_pairs(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's pair id and the total weight per pair id. `weights` must be positive."""
    row, column = (ids.astype(np.int64) - ids.min() for ids in (left, right))
    height = row.max() + 1
    width = column.max() + 1
    max_cells = _CELLS_PER_ENTRY * len(row)
    dense_height = min(height, max(math.isqrt(max_cells), max_cells // width))
    dense_width = min(width, max_cells // dense_height)
    is_dense = (row < dense_height) & (column < dense_width)
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense)

    flat_indices = row[dense] * dense_width + column[dense]
    table = np.bincount(flat_indices, weights[dense])
    nonzero = np.flatnonzero(table > 0)
    id_by_cell = np.empty(len(table), np.int64)
    pair_ids = np.empty(len(row), np.int64)
    id_by_cell[nonzero] = np.arange(len(nonzero))
    pair_ids[dense] = id_by_cell[flat_indices]

    _, inverse = np.unique(row[sparse] * width + column[sparse], return_inverse=True)
    pair_ids[sparse] = len(nonzero) + inverse
    return pair_ids, np.r_[
        table[nonzero], np.bincount(inverse, weights[sparse])
    ].astype(np.int64)


def count_phrases(
    ids: Sequence[np.ndarray], weights: np.ndarray, min_count: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative entry index and total count for each phrase reaching `min_count`.

    `ids` holds one array per word position.
    """
    if not len(weights):
        return np.zeros((2, 0), np.int64)
    pair_ids, counts = count_pairs(ids[0], ids[1], weights)
    frequent = np.flatnonzero(counts >= min_count)
    if len(ids) == 2:
        indices = np.empty(len(counts), np.int64)
        indices[pair_ids] = np.arange(len(pair_ids))
        return indices[frequent], counts[frequent]

    ranks = np.full(len(counts), -1)
    ranks[frequent[np.argsort(-counts[frequent], kind="stable")]] = np.arange(
        len(frequent)
    )
    candidates = np.flatnonzero(ranks[pair_ids] >= 0)
    reduced_ids = [
        ranks[pair_ids[candidates]],
        *[word_ids[candidates] for word_ids in ids[2:]],
    ]
    indices, counts = count_phrases(reduced_ids, weights[candidates], min_count)
    return candidates[indices], counts


class Tiling(NamedTuple):
    """Equal-frequency bands of word ids, each defined by its last id.

    A phrase's tile is determined by its first and last word. If a word spans several bands, its
    phrases are hashed across them, so the most frequent words and pairs do not skew tile sizes.
    """

    band_ends: np.ndarray

    def entries(self, ids: Sequence[np.ndarray]) -> pa.Table:
        """Return the distinct phrases in `ids` and their counts, with one row per tile."""
        distinct, counts = count_phrases(ids, np.ones(len(ids[0])))
        ids, hashes = [word_ids[distinct] for word_ids in ids], np.uint64(0)
        for word_ids in ids:
            hashes = (hashes + word_ids.astype(np.uint64)) * _HASH_MULTIPLIER
        row = self._band(ids[0], hashes >> 44)
        column = self._band(ids[-1], hashes >> 24 & 2**20 - 1)
        tiles = row * len(self.band_ends) + column
        sort_keys = tiles.astype(np.min_scalar_type(len(self.band_ends) ** 2))
        order = np.argsort(sort_keys, kind="stable")
        starts = np.flatnonzero(changes(tiles[order]))
        offsets = np.append(starts, len(order))
        blob_indices = np.arange(len(ids) * len(starts))

        blobs = pa.concat_arrays(
            [to_blobs(word_ids[order].astype(np.int32), offsets) for word_ids in ids]
        )
        by_tile = blobs.take(blob_indices.reshape(len(ids), len(starts)).T.ravel())
        return pa.table(
            {
                "words": np.full(len(starts), len(ids), np.int32),
                "tile": tiles[order[starts]],
                "ids": pa.ListArray.from_arrays(
                    np.arange(len(offsets)) * len(ids), by_tile
                ),
                "counts": to_blobs(counts[order].astype(np.uint32), offsets),
            }
        )

    def _band(self, ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        bands = np.searchsorted(self.band_ends, ids)
        span_ends = np.searchsorted(self.band_ends, self.band_ends, "right")
        return bands + (hashes.astype(np.int64) * (span_ends[bands] - bands) >> 20)


def count_tile(
    batches: Iterator[pa.RecordBatch],
    num_words: int,
    min_count: int,
    max_buffered_entries: int,
) -> pa.RecordBatch:
    """Count a tile's frequent phrases, merging entries whenever the buffer grows too large."""

    def merge_counts(chunks: list[np.ndarray], threshold: int) -> np.ndarray:
        *ids, weights = np.hstack(chunks)
        indices, counts = count_phrases(ids, weights, threshold)
        return np.vstack([*[word_ids[indices] for word_ids in ids], counts])

    chunks = []
    for batch in batches:
        blobs = batch["ids"].flatten()
        ids = [from_blobs(blobs[i::num_words], np.int32)[0] for i in range(num_words)]
        chunks.append(np.vstack([*ids, from_blobs(batch["counts"], np.uint32)[0]]))
        if sum(chunk.shape[1] for chunk in chunks) > max(
            max_buffered_entries, 2 * chunks[0].shape[1]
        ):
            chunks = [merge_counts(chunks, 1)]
    merged = merge_counts(chunks, min_count)
    offsets, ids = np.arange(merged.shape[1] + 1) * num_words, merged[
        :-1
    ].T.ravel().astype(np.int32)
    return pa.record_batch(
        [pa.ListArray.from_arrays(offsets, ids), merged[-1]], ["ids", "f"]
    )
