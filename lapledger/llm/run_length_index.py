"""A run-length compressed suffix index, sized for a single task to build over a set of fragments.

Based on Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space" (2018),
and Boucher et al., "PHONI: Streamed matching statistics with multi-genome references" (2021). The
Burrows-Wheeler transform (BWT) of repetitive text has few runs. The index stores only those runs
and a suffix array sample at the end of each.
"""

import numpy as np

from lapledger.llm.batches import changes, lengths_to_run_ids

_KEY_BYTES = 7


def sliding_uint64_view(content: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content), "<u8", padded, strides=(1,))


class RunLengthIndex:
    """Index of the `content` fragments delimited by `bounds`, each ending in its own sentinel.

    Positions include the sentinels, and `fragment` maps each position to its fragment. Matches
    never cross a sentinel.
    """

    def __init__(self, content: np.ndarray, bounds: np.ndarray):
        self._sizes = np.diff(bounds)
        self._ends = bounds[1:] + np.arange(len(self._sizes))
        self._words = sliding_uint64_view(np.insert(content, bounds[1:], 0))
        self.fragment = lengths_to_run_ids(self._sizes + 1)

        suffixes = self._sorted_suffixes()
        bwt = np.insert(content + np.uint16(1), bounds[1:], 0)[suffixes - 1]
        is_run_start = changes(bwt)
        self.run_starts = np.flatnonzero(is_run_start)
        self.run_symbols = bwt[self.run_starts]
        lengths = np.diff(self.run_starts, append=len(bwt))
        self.run_end_samples = suffixes[self.run_starts + lengths - 1]

        # LF mapping: sorting runs by symbol orders their suffixes as if that symbol were prepended.
        by_symbol = np.argsort(self.run_symbols, kind="stable")
        self._leads_to, self._run_above = np.empty((2, len(lengths)), np.int64)
        self._leads_to[by_symbol] = np.cumsum(lengths[by_symbol]) - lengths[by_symbol]
        self._run_above[by_symbol] = np.roll(by_symbol, 1)
        padded = np.pad(is_run_start, (0, -len(is_run_start) % 64))
        self._run_bits = np.packbits(padded, bitorder="little").view("<u8")
        self._runs_so_far = np.cumsum(np.bitwise_count(self._run_bits), dtype=np.int64)

    def matching_statistics(self, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match with any smaller suffix.

        All fragments are streamed through the index together, from last byte to first. Within a
        run, the match extends by one byte. At the start of a run, it jumps to the end sample of the
        previous run in symbol order and its length is recomputed. Lengths are capped at `enough`.
        """
        sources, lengths = np.zeros((2, len(self.fragment)), np.int64)
        # Sentinels sort first, in fragment order. Put the longest fragments at the front.
        row = np.argsort(-self._sizes)
        position = self._ends[row]
        source = self._ends[row - 1]
        length = np.zeros_like(row)
        for num_active in len(row) - np.cumsum(np.bincount(self._sizes))[:-1]:
            row = row[:num_active]
            position = position[:num_active] - 1
            source = source[:num_active] - 1
            length = length[:num_active] + 1
            run = self._run_of(row)
            run_offset = row - self.run_starts[run]
            at_start = np.flatnonzero(run_offset == 0)
            prev_run = self._run_above[run[at_start]]
            # The first run of the smallest byte is preceded by the last sentinel.
            source[at_start] = np.where(
                self.run_symbols[prev_run],
                self.run_end_samples[prev_run] - 1,
                self._ends[-1],
            )
            length[at_start] = self._common_bytes(
                position[at_start], source[at_start], enough
            )
            sources[position], lengths[position] = source, length
            row = self._leads_to[run] + run_offset
        return sources, np.minimum(lengths, enough)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        higher_bits = self._run_bits[rows >> 6] >> (rows & 63).astype(np.uint64) >> 1
        return self._runs_so_far[rows >> 6] - np.bitwise_count(higher_bits) - 1

    def _bytes_left(self, positions: np.ndarray) -> np.ndarray:
        return self._ends[self.fragment[positions]] - positions

    def _common_bytes(
        self, left: np.ndarray, right: np.ndarray, enough: int
    ) -> np.ndarray:
        limit = np.minimum(
            np.minimum(self._bytes_left(left), self._bytes_left(right)), enough
        )
        prefix_lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(0, enough, 8):
            diff_bits = (
                self._words[left[active] + offset] ^ self._words[right[active] + offset]
            )
            prefix_lengths[active] += (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            active = active[(diff_bits == 0) & (limit[active] > offset + 8)]
            if not len(active):
                break
        return np.minimum(prefix_lengths, limit)

    def _sorted_suffixes(self) -> np.ndarray:
        """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied."""
        rows = np.arange(len(self.fragment))
        remaining = self._bytes_left(rows)
        key_lengths = np.minimum(remaining, _KEY_BYTES).astype(np.uint64)
        keys = (self._words & ((1 << 8 * key_lengths) - 1)).byteswap() | key_lengths
        suffixes = np.argsort(keys)
        is_first = changes(keys[suffixes])
        suffixes[: len(self._ends)], is_first[: len(self._ends)] = self._ends, True

        ranks, depth = np.empty_like(rows), _KEY_BYTES
        while len(rows):
            ranks[suffixes[rows]] = np.maximum.accumulate(rows * is_first)
            rows = rows[~(is_first & np.append(is_first[1:], True))]
            tied = suffixes[rows]
            keys = ranks[tied] << 32 | ranks[tied + np.minimum(remaining[tied], depth)]
            order = np.argsort(keys)
            suffixes[rows], is_first, depth = (
                tied[order],
                changes(keys[order]),
                2 * depth,
            )
        return suffixes
