"""Route all occurrences of a substring to the same task without shuffling every substring.

Each text window selects an anchor, a little over half its length, based only on its content (Groot
Koerkamp and Pibiri, "The mod-minimizer", 2024). Identical windows therefore have identical anchors,
and about fifteen consecutive windows share one. Only anchor hashes are counted across the corpus.
A window with a unique anchor cannot be a duplicate and is not shuffled. All other windows get a
route (a partition key) that depends on the anchor's frequency:

- Rare anchors are routed by the blocks that contain them, so a duplicated passage stays together.
- Common anchors are routed by anchor hash, which spreads large duplicate groups over many tasks.
- Hot anchors are routed by window hash, which avoids skew even from boilerplate.

Identical windows always get the same route. A hash collision only shuffles some extra text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapledger.llm.batches import (
    changes,
    from_blobs,
    to_record_batch,
    flatten_utf8,
    steps,
    to_blobs,
)
from lapledger.llm.run_length_index import sliding_uint64_view

ANCHOR_COUNTS_SCHEMA = "bucket bigint, block bigint, keys binary, counts binary"
ANCHOR_ROUTES_SCHEMA = "block bigint, bucket bigint, keys binary, routes binary"

_ROUTE_BY_WINDOW = 0
_CACHED_WINDOWS = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRouter(NamedTuple):
    """Routes windows of `window_bytes` in three steps, counting anchors in `buckets` hash buckets.

    An anchor is rare with at most `rare` occurrences, and hot with more than `crowded`.
    """

    window_bytes: int
    buckets: int
    rare: int
    crowded: int

    def count_anchors(self, block: pa.RecordBatch) -> pa.Table:
        """Count the occurrences of each distinct anchor in a block, with one row per bucket."""
        content, offsets = flatten_utf8(block["text"])
        keys, counts = np.unique(
            self._anchors(sliding_uint64_view(content), offsets)[2], return_counts=True
        )
        bucket_starts = np.flatnonzero(changes(keys >> 32))
        bucket_offsets = np.append(bucket_starts, len(keys))
        return pa.table(
            {
                "bucket": keys[bucket_starts] >> 32,
                "block": pa.repeat(block["block"][0], len(bucket_starts)),
                "keys": to_blobs(keys.astype(np.uint32), bucket_offsets),
                "counts": to_blobs(
                    counts.clip(max=2**16 - 1).astype(np.uint16), bucket_offsets
                ),
            }
        )

    def choose_routes(self, bucket: pa.Table) -> pa.Table:
        """Return each block's routes for the anchors that occur more than once in the corpus."""
        batch = to_record_batch(bucket)
        keys, offsets = from_blobs(batch["keys"], np.uint32)
        anchor_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(anchor_ids, from_blobs(batch["counts"], np.uint16)[0])[
            anchor_ids
        ]
        dup_idx = np.flatnonzero(totals > 1)
        dup_offsets = np.searchsorted(dup_idx, offsets)

        block_set_hashes = np.zeros(len(keys), np.uint64)
        block_hashes = _mix_bits(batch["block"].to_numpy().astype(np.uint64) + 1)
        np.add.at(
            block_set_hashes,
            anchor_ids[dup_idx],
            np.repeat(block_hashes, np.diff(dup_offsets)),
        )
        routes = np.where(
            totals[dup_idx] <= self.rare,
            block_set_hashes[anchor_ids[dup_idx]] >> 32,
            keys[dup_idx],
        )
        routes[totals[dup_idx] > self.crowded] = _ROUTE_BY_WINDOW
        anchor_routes = {
            "block": batch["block"],
            "bucket": batch["bucket"],
            "keys": to_blobs(keys[dup_idx], dup_offsets),
            "routes": to_blobs(routes.astype(np.uint32), dup_offsets),
        }
        return pa.table(anchor_routes).filter(np.diff(dup_offsets) > 0)

    def route_windows(
        self, content: np.ndarray, offsets: np.ndarray, anchor_routes: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and route of each candidate duplicate window in a block."""
        anchor_routes = anchor_routes.sort_by("bucket")
        words = sliding_uint64_view(content)
        low_bits, key_offsets = from_blobs(anchor_routes["keys"], np.uint32)
        dup_keys = (
            np.repeat(anchor_routes["bucket"].to_numpy(), np.diff(key_offsets)) << 32
            | low_bits
        )
        run_starts, run_lengths, keys = self._anchors(words, offsets)
        key_idx = np.searchsorted(dup_keys, keys)
        is_dup = np.append(dup_keys, -1)[key_idx] == keys

        run_starts = run_starts[is_dup]
        run_lengths = run_lengths[is_dup]
        key_idx = key_idx[is_dup]
        starts = np.repeat(run_starts, run_lengths) + steps(run_lengths)
        routes = np.repeat(
            from_blobs(anchor_routes["routes"], np.uint32)[0][key_idx], run_lengths
        )
        hot_idx = np.flatnonzero(routes == _ROUTE_BY_WINDOW)
        routes[hot_idx] = (
            _hash_substrings(words, starts[hot_idx], self.window_bytes) >> 32
        )
        return starts, routes

    def _anchors(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and anchor key of each run of windows that share an anchor."""
        num_candidates = (self.window_bytes - 6) // 2
        num_windows = max(len(words) - self.window_bytes + 1, 0)
        positions = np.empty(len(words), np.int32)
        for start in range(0, num_windows, _CACHED_WINDOWS):
            count = min(_CACHED_WINDOWS, num_windows - start)
            seeds = words[start : start + count + 2 * num_candidates - 1]
            # Odd window sizes fit eight-byte seeds; even sizes fit seven-byte seeds.
            seed_hashes = (seeds << 8 * (1 - self.window_bytes % 2)) * _HASH_MULTIPLIER
            positions[start : start + count] = start + _select_anchor_positions(
                seed_hashes, num_candidates
            )

        valid_counts = np.maximum(np.diff(offsets) - self.window_bytes + 1, 0)
        tail_lengths = np.diff(offsets) - valid_counts
        positions[
            np.repeat(offsets[:-1] + valid_counts, tail_lengths) + steps(tail_lengths)
        ] = -1
        run_starts = np.flatnonzero(changes(positions))
        run_lengths = np.diff(run_starts, append=len(positions))
        is_valid = positions[run_starts] >= 0
        run_starts = run_starts[is_valid]
        run_lengths = run_lengths[is_valid]
        hashes = _hash_substrings(
            words, positions[run_starts], self.window_bytes - num_candidates + 1
        )
        keys = (hashes >> 32) % self.buckets << 32 | _mix_bits(hashes) >> 32
        return run_starts, run_lengths, keys.astype(np.int64)


def _select_anchor_positions(
    seed_hashes: np.ndarray, num_candidates: int
) -> np.ndarray:
    """Select each window's anchor to start or end with its minimum-hash seed, whichever fits."""
    positions = np.arange(len(seed_hashes))
    minima = seed_hashes.view(np.int64) & -(2**32) | positions
    span = 1
    while step := min(span, 2 * num_candidates - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    seed_pos = minima & (2**32 - 1)
    return seed_pos - num_candidates * (
        seed_pos - positions[: len(seed_pos)] >= num_candidates
    )


def _hash_substrings(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = _mix_bits(hashes ^ words[starts + offset])
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 32) * _HASH_MULTIPLIER
