"""Near-duplicate document detection using SimHash with pigeonring candidate pruning.

Based on Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search" (2018).
Arrange a fingerprint's m segments in a ring. If two fingerprints differ in at most d bits, there is
a start segment from which the first l segments differ in at most l * d / m bits, for every l.

With m = d + 1, the first segment of such a chain matches exactly and the second differs in at most
one bit. These two segments form the shuffle key. Longer chains are checked within each bucket, and
the remaining candidates get a full Hamming distance check. There are no false negatives.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    xxhash64,
)

from lapledger.llm.batches import lengths_to_run_ids
from lapledger.llm.groups import add_component_min
from lapledger.llm.tables import unnest_row, nest_row
from lapledger.llm.text import (
    ascii_lower,
    document_key,
    let,
    null_to_empty,
    phrase,
    places,
    extract_words,
)
from lapledger.llm.tiles import TileBatch, assign_tiles, map_tiles
from lapledger.operators.joins import join_lookup
from lapledger.runtime import stage

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3


@dataclass(frozen=True)
class PigeonringSearch:
    """Similarity search for fingerprints within a Hamming distance of `max_distance`.

    A chain's second segment is split into `pieces`. At most one of them contains a differing bit,
    so each key omits one piece. More pieces mean more keys per fingerprint and smaller buckets.
    Neither `pieces` nor `tile_rows` affects the result.
    """

    max_distance: int = 3
    pieces: int = 4
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS:
            raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")

    def links(self, distinct_df: DataFrame) -> DataFrame:
        """Return edges that give the same connected components as all near-duplicate pairs.

        Within a tile, each fingerprint is linked to the first member of its component, so the
        number of output rows is linear rather than quadratic in the size of the component.
        """
        keys = [
            struct(
                lit(start).alias("start"),
                xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)).alias(
                    "bucket"
                ),
            )
            for start, mask in self.key_masks()
        ]
        bucketed_df = distinct_df.select("fingerprint", inline(array(*keys)))
        bucket_cols = ["start", "bucket"]
        tiled_df = assign_tiles(bucketed_df, bucket_cols, "fingerprint", self.tile_rows)
        link_fn = partial(
            _link_near_duplicates,
            chains=self.chain_masks(),
            max_distance=self.max_distance,
        )
        return map_tiles(
            tiled_df, bucket_cols, "fingerprint", link_fn, "one bigint, other bigint"
        )

    def key_masks(self) -> list[tuple[int, int]]:
        """Return (start, signed mask) pairs. A valid chain matches exactly on one of its masks."""
        segments = self._segments()
        return [
            (
                start,
                int(_bit_mask([*first, *np.setdiff1d(second, piece)]).view(np.int64)),
            )
            for start, (first, second) in enumerate(
                zip(segments, segments[1:] + segments[:1])
            )
            for piece in np.array_split(second, min(self.pieces, len(second)))
        ]

    def chain_masks(self) -> np.ndarray:
        """Return the bit mask of each chain, indexed by [start segment, length - 1]."""
        masks = np.array([_bit_mask(segment) for segment in self._segments()])
        rotations = [np.roll(masks, -start) for start in range(len(masks))]
        return np.bitwise_or.accumulate(rotations, axis=1)

    def _segments(self) -> list[np.ndarray]:
        return np.array_split(np.arange(FINGERPRINT_BITS), self.max_distance + 1)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `document` key and SimHash `fingerprint`.

    A bit is set if it is set in more than half of the XXH64 shingle hashes. Shingles are
    ASCII-lowercased word n-grams, including duplicates. A text shorter than `shingle_words` words
    is a single shingle. A text that is null or has no words gets fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        count = greatest(size(words) - shingle_words + 1, least(size(words), lit(1)))
        return transform(
            places(count), lambda i: xxhash64(phrase(words, i, shingle_words))
        )

    def simhash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.set_column(1, "fingerprint", _majority_bits(batch["hashes"]))

    hashes = let(extract_words(ascii_lower(null_to_empty("text"))), hash_shingles)
    hashed_df = docs.select(document_key().alias("document"), hashes.alias("hashes"))
    schema = hashed_df.select(
        "document", lit(0).cast("long").alias("fingerprint")
    ).schema
    return hashed_df.mapInArrow(lambda batches: map(simhash_batch, batches), schema)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    search: PigeonringSearch = PigeonringSearch(),
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Fingerprints are deduplicated first, so exact duplicates add no search cost. Texts without words
    form one group. Duplicate rows each produce an output row. Null ids sort last, so `component_id`
    is null only if every id in the group is null. All shingles are used regardless of text length,
    and ties give a 0 bit. Other columns are ignored. Empty input produces empty output.
    """
    fingerprints_df, groups_df = _group_fingerprints(docs, shingle_words, search)
    return join_lookup(
        fingerprints_df, groups_df.select("fingerprint", "least"), ["fingerprint"]
    ).select(
        "document.doc_id", "fingerprint", col("least.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    search: PigeonringSearch = PigeonringSearch(),
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept. Ties on both id and text are broken arbitrarily.
    """
    _, groups_df = _group_fingerprints(docs, shingle_words, search)
    canonical_df = groups_df.filter("document = least").select("document")
    # Match the staged key's type, including nullability, so the join reuses the dedup shuffle.
    join_key = document_key().cast(canonical_df.schema["document"].dataType)
    deduped_df = nest_row(docs, document=join_key).dropDuplicates(["document"])
    return unnest_row(deduped_df.join(canonical_df, "document", "left_semi"))


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, search: PigeonringSearch
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and the group assignment of each distinct fingerprint.

    The latter holds the smallest key per fingerprint (`document`) and per group (`least`).
    """
    fingerprints_df = stage(compute_fingerprints(docs, shingle_words))
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("document"))
    )
    return fingerprints_df, add_component_min(
        distinct_df, search.links(distinct_df), "fingerprint", "document"
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    counts = hashes.value_lengths().to_numpy()
    non_empty = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[non_empty]
    hash_bytes = (
        hashes.flatten().to_numpy().view(np.uint8).reshape(-1, FINGERPRINT_BITS // 8)
    )
    majority = np.zeros((len(counts), FINGERPRINT_BITS), bool)
    for byte_idx in range(FINGERPRINT_BITS // 8):
        byte_values = np.ascontiguousarray(hash_bytes[:, byte_idx])
        for bit in range(8):
            bit_counts = np.add.reduceat(
                (byte_values >> bit) & 1, starts, dtype=np.int32
            )
            majority[non_empty, 8 * byte_idx + bit] = (
                bit_counts > counts[non_empty] // 2
            )
    return pa.array(np.packbits(majority, bitorder="little").view(np.int64))


def _link_near_duplicates(
    tiles: TileBatch, chains: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Filter each tile's pairs with increasingly long chains, and link those that pass them all."""
    fingerprints = tiles.rows["fingerprint"].to_numpy()
    chain_starts = tiles.rows["start"].to_numpy()
    bits = fingerprints.view(np.uint64)
    row_ids = np.arange(len(bits))
    tile_ids = lengths_to_run_ids(tiles.ends - tiles.starts)
    middles = tiles.middles[tile_ids]
    ends = tiles.ends[tile_ids]
    roots = row_ids.copy()

    # Vectorized across tiles: each iteration compares every row with its next candidate.
    left = row_ids[row_ids < middles]
    right = np.where(middles == ends, row_ids + 1, middles)[left]
    while (has_candidate := right < ends[left]).any():
        left = left[has_candidate]
        right = right[has_candidate]
        diff_bits = bits[left] ^ bits[right]
        candidates = np.flatnonzero(roots[left] != roots[right])
        # The longest chain covers all segments, so it is the full Hamming distance check.
        for length in range(min(3, len(chains)), len(chains) + 1):
            masks = chains[chain_starts[left[candidates]], length - 1]
            distances = np.bitwise_count(diff_bits[candidates] & masks)
            candidates = candidates[distances <= length * max_distance // len(chains)]
        _union_pairs(roots, left[candidates], right[candidates])
        right = right + 1

    is_linked = roots != row_ids
    return pa.record_batch(
        {"one": fingerprints[is_linked], "other": fingerprints[roots[is_linked]]}
    )


def _bit_mask(positions: np.ndarray | list[int]) -> np.uint64:
    return np.bitwise_or.reduce(np.uint64(1) << np.array(positions, np.uint64))


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's sets in place (union-find), pointing every row at its set's first row."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
