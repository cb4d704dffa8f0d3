"""Exact substring deduplication across documents, using run-length suffix indexes.

A corpus is too large to index in one task. Instead, each potentially duplicated text window is
routed by its content (see `anchors`), and adjacent windows with the same route are shuffled as one
fragment. Each task indexes its fragments a megabyte at a time, streams their matching statistics
and marks the long matches. All occurrences of a window go to the same index, which compares the raw
bytes, so the result is exact.

Texts are shuffled once. The other shuffles carry anchor hashes, fragments and the marked spans.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, octet_length
from pyspark.sql.types import StructType

from lapledger.llm.anchors import (
    ANCHOR_COUNTS_SCHEMA,
    ANCHOR_ROUTES_SCHEMA,
    AnchorRouter,
)
from lapledger.llm.batches import changes, flatten_utf8, steps, to_blobs
from lapledger.llm.blocks import TextBlocks
from lapledger.llm.run_length_index import RunLengthIndex
from lapledger.llm.tables import unnest_row, nest_row
from lapledger.llm.text import null_to_empty

MIN_MATCH_BYTES = 50

_MAX_RANK = 2**63 - 1
_BLOCKS_PER_BUCKET = 2
_FRAGMENTS_SCHEMA = "route bigint, content binary, rank bigint, block bigint, size bigint, starts array<bigint>"
_SPANS_SCHEMA = "block bigint, start bigint, end bigint"
_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)


@dataclass(frozen=True)
class PartitionSizes:
    """Tuning parameters for partitioning the work. They do not affect the result."""

    block_bytes: int = 4 * 2**20
    index_bytes: int = 2**20
    fragment_windows: int = 512
    rare_anchor: int = 8
    crowded_anchor: int = 2**15


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur in a text with a smaller `doc_id`.

    Texts are compared as raw UTF-8 bytes, without truncation or normalization, and matches never
    cross document boundaries. All rows and columns are preserved, and `n_bytes`, `n_removed`,
    `removed_spans` (maximal, end-exclusive) and `kept_bytes` are added. `text` holds the remaining
    content, with U+FFFD replacing any character split by a removal.

    Null text is treated as empty. Duplicates within a text are kept, and rows with the same id are
    not deduplicated against each other. Null ids sort last. Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK))
    nested_df = nest_row(docs, rank=rank, text=null_to_empty("text").cast("binary"))
    nested_df = nested_df.withColumn("row", col("row").withField("text", lit("")))
    blocks = TextBlocks(nested_df, "rank", sizes.block_bytes)
    num_buckets = math.ceil(blocks.count / _BLOCKS_PER_BUCKET)
    routing = AnchorRouter(
        min_bytes, num_buckets, sizes.rare_anchor, sizes.crowded_anchor
    )

    anchor_counts = blocks.visit(routing.count_anchors, ANCHOR_COUNTS_SCHEMA).groupBy(
        "bucket"
    )
    routes_df = anchor_counts.applyInArrow(
        lambda bucket: routing.choose_routes(bucket), ANCHOR_ROUTES_SCHEMA
    )
    extract_fn = partial(
        _extract_fragments, routing=routing, most_windows=sizes.fragment_windows
    )
    search_fn = partial(
        _find_duplicate_spans, min_bytes=min_bytes, index_bytes=sizes.index_bytes
    )
    fragments_df = blocks.revisit(routes_df, extract_fn, _FRAGMENTS_SCHEMA)
    spans_df = (
        fragments_df.repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(search_fn, _SPANS_SCHEMA)
    )
    return unnest_row(
        blocks.revisit(
            spans_df,
            _remove_spans,
            StructType([blocks.schema["row"], *StructType.fromDDL(_RESULT_SCHEMA)]),
        ),
        text=make_valid_utf8(col("kept").cast("string")),
        n_bytes=col("n_bytes"),
        n_removed=col("n_bytes") - octet_length("kept"),
        removed_spans=col("spans"),
        kept_bytes=col("kept"),
    )


def _extract_fragments(
    block: pa.RecordBatch,
    answers: pa.RecordBatch,
    routing: AnchorRouter,
    most_windows: int,
) -> pa.Table:
    """Return a block's distinct fragments, each with `rank` and `starts` from its first document.

    Copies in later documents of the block are removed regardless of the search result. They are
    emitted as spans without content, so even a frequent passage adds only one row per block to its
    route.
    """
    content, offsets = flatten_utf8(block["text"])
    windows, routes = routing.route_windows(content, offsets, answers)
    run_starts = np.flatnonzero(
        changes(routes) | changes(windows - np.arange(len(windows)))
    )
    fragments_per_run = -(-np.diff(run_starts, append=len(windows)) // most_windows)
    first_windows = np.repeat(run_starts, fragments_per_run) + most_windows * steps(
        fragments_per_run
    )
    starts = windows[first_windows]
    ends = (
        starts + np.diff(first_windows, append=len(windows)) + routing.window_bytes - 1
    )
    ranks = block["rank"].to_numpy()[np.searchsorted(offsets, starts, "right") - 1]

    text, seen = content.tobytes(), {}
    indexed_spans = enumerate(zip(starts.tolist(), ends.tolist()))
    first_copy = np.fromiter(
        (seen.setdefault(text[a:b], i) for i, (a, b) in indexed_spans), int
    )
    is_duplicate = ranks > ranks[first_copy]
    dup_starts, dup_ends = _merge_spans(
        starts[is_duplicate], ends[is_duplicate], offsets
    )
    candidates = np.flatnonzero(~is_duplicate)[
        np.argsort(first_copy[~is_duplicate], kind="stable")
    ]
    group_starts = np.flatnonzero(changes(first_copy[candidates]))
    unique_ids = candidates[group_starts]
    num_dups = len(dup_starts)
    return pa.table(
        {
            "route": np.r_[
                routes[first_windows[unique_ids]],
                np.full(num_dups, block["block"][0].as_py()),
            ],
            "content": pa.array([*seen, *[b""] * num_dups], pa.binary()),
            "rank": np.r_[ranks[unique_ids], np.full(num_dups, _MAX_RANK)],
            "block": pa.repeat(block["block"][0], len(unique_ids) + num_dups),
            "size": np.r_[ends[unique_ids] - starts[unique_ids], dup_ends - dup_starts],
            "starts": pa.ListArray.from_arrays(
                np.r_[group_starts, len(candidates) + np.arange(num_dups + 1)],
                np.r_[starts[candidates], dup_starts],
            ),
        }
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans to remove, given fragments sorted by route. No route is split across indexes."""
    pending = []
    for batch in batches:
        fragments = pa.concat_batches([*pending, batch])
        is_duplicate = _is_full_duplicate(fragments)
        dup_ids = np.flatnonzero(is_duplicate)
        yield _to_block_spans(
            fragments,
            dup_ids,
            np.zeros_like(dup_ids),
            fragments["size"].to_numpy()[dup_ids],
        )

        fragments = fragments.filter(~is_duplicate)
        sizes = fragments["size"].to_numpy()
        route_starts = np.flatnonzero(changes(fragments["route"].to_numpy()))
        splits = route_starts[
            changes((np.cumsum(sizes) - sizes)[route_starts] // index_bytes)
        ]
        yield from (
            _find_long_matches(fragments[start:end], min_bytes)
            for start, end in pairwise(splits)
        )
        pending = [fragments[start:] for start in splits[-1:]]
    yield from (_find_long_matches(fragments, min_bytes) for fragments in pending)


def _is_full_duplicate(fragments: pa.RecordBatch) -> np.ndarray:
    """Flag spans without content and fragments that have an earlier copy in another block."""
    content_ids = fragments["content"].dictionary_encode().indices.to_numpy()
    ranks = fragments["rank"].to_numpy()
    min_ranks = np.full(len(fragments), _MAX_RANK)
    np.minimum.at(min_ranks, content_ids, ranks)
    return (ranks > min_ranks[content_ids]) | (
        np.diff(flatten_utf8(fragments["content"])[1]) == 0
    )


def _find_long_matches(fragments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Index the fragments and return the spans of windows that occur in an earlier document."""
    content, offsets = flatten_utf8(fragments["content"])
    index = RunLengthIndex(content, offsets)
    sources, lengths = index.matching_statistics(enough=min_bytes)

    # Long matches link all occurrences of a window into a chain rooted at its smallest suffix.
    matched = np.flatnonzero(lengths >= min_bytes)
    roots = np.arange(len(sources))
    unresolved = matched
    roots[matched] = sources[matched]
    while len(unresolved := unresolved[lengths[roots[unresolved]] >= min_bytes]):
        roots[unresolved] = roots[roots[unresolved]]
    ranks = fragments["rank"].to_numpy()[index.fragment]
    min_ranks = ranks.copy()
    np.minimum.at(min_ranks, roots[matched], ranks[matched])

    boundaries = np.flatnonzero(np.diff(min_ranks[roots] < ranks, prepend=False))
    fragment_ids = index.fragment[boundaries[::2]]
    base_offsets = offsets[fragment_ids] + fragment_ids
    return _to_block_spans(
        fragments,
        fragment_ids,
        boundaries[::2] - base_offsets,
        boundaries[1::2] - base_offsets + min_bytes - 1,
    )


def _to_block_spans(
    fragments: pa.RecordBatch,
    fragment_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Convert fragment-relative spans to block-relative spans, one per fragment occurrence."""
    fragment_starts = fragments["starts"].take(fragment_ids)
    span_ids = fragment_starts.value_parent_indices().to_numpy()
    base_offsets = fragment_starts.flatten().to_numpy()
    columns = [
        fragments["block"].take(fragment_ids[span_ids]),
        base_offsets + starts[span_ids],
        base_offsets + ends[span_ids],
    ]
    return pa.record_batch(columns, ["block", "start", "end"])


def _remove_spans(block: pa.RecordBatch, marked: pa.RecordBatch) -> pa.Table:
    content, offsets = flatten_utf8(block["text"])
    starts, ends = _merge_spans(
        marked["start"].to_numpy(), marked["end"].to_numpy(), offsets
    )
    span_offsets = np.searchsorted(starts, offsets)
    base_offsets = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )

    run_lengths = np.diff(
        np.r_[0, np.column_stack([starts, ends]).ravel(), len(content)]
    )
    kept_bytes = content[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return pa.table(
        {
            "row": block["row"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": to_blobs(
                kept_bytes, offsets - np.r_[0, np.cumsum(ends - starts)][span_offsets]
            ),
        }
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = changes(np.searchsorted(offsets, starts, "right"))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]
