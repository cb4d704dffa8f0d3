"""Pack examples into training sequences using vector bin packing.

Each sequence has three capacity limits: total tokens, segments, and tokens that contribute to the
loss. The dot-product heuristic of Panigrahy et al., "Heuristics for vector bin packing" (2011),
fills one sequence at a time with the piece whose demands best match the remaining capacity.

Texts are shuffled once, which training requires anyway, into shards based on a content hash. Each
shard is tokenized, split and packed in bounded pools, so the much larger token ids never cross
the network. Sequence ids are derived from the shard and do not depend on which task packs it.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from lapledger.llm.text import null_to_empty
from lapledger.llm.vocabularies import BYTE_LEVEL_BPE_FILE, TextEncoder, vocabulary_path
from lapledger.operators.joins import join_lookup
from lapledger.runtime import get_shuffle_partitions, stage_and_count

END_ID = 1
POOL_PIECES = 4096
_BATCH_PIECES = 512
# Duplicate rows go to the same shard unless they would fill more than this fraction of it.
_HOT_KEY_FRACTION = 1 / 16
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PACKED_SCHEMA = (
    "start bigint, length bigint, example_tokens bigint, loss_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary, loss_mask binary"
)


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


class _Piece(NamedTuple):
    example: object
    start: int
    example_tokens: int
    ids: np.ndarray
    bears_loss: np.ndarray


def pack_sequences(
    examples: DataFrame,
    encoder: TextEncoder,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    loss_spans: str | None = None,
    end_id: int = END_ID,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack every token into exactly one sequence.

    `loss_spans` names a column of sorted, disjoint code point ranges that contribute to the loss,
    as returned by `format_chats`. If omitted, all tokens contribute. An example is split only if it
    exceeds a limit on its own, in which case its pieces are as long as the limits allow.

    Returns one row per piece: the id, `start` within the example, `length`, `example_tokens`,
    `loss_tokens`, `sequence_id`, `offset` within the sequence, `token_ids` as little-endian 32-bit
    integers, and `loss_mask` as one byte per token. Null or empty text yields only `end_id`.
    Duplicate rows are packed once per occurrence, and null ids are preserved. Other columns are
    ignored, and empty input gives empty output. Ties between pieces are broken by row hash, so the
    packing is deterministic regardless of upstream or downstream partitioning.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    spans = coalesce(loss_spans, array()) if loss_spans else lit(None)
    input_df = examples.select(
        col(id_column).alias("example"),
        null_to_empty("text").alias("text"),
        spans.cast(_SPANS_TYPE).alias("spans"),
    )
    num_shards = max(1, math.ceil(input_df.count() / pool_pieces))

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.load()
        records = (record for batch in batches for record in zip(*batch.columns))
        for shard, shard_records in groupby(records, itemgetter(-1)):
            pieces = _iter_pieces(shard_records, encode, limits, end_id)
            # Interleave sequence ids across shards to keep them unique without coordination.
            next_id = shard.as_py()
            while pool := list(islice(pieces, pool_pieces)):
                demands = np.array(
                    [(len(piece.ids), 1, piece.bears_loss.sum()) for piece in pool]
                )
                sequences, offsets = place(demands, limits)
                ids = next_id + num_shards * sequences
                next_id = ids.max() + num_shards
                for start in range(0, len(pool), _BATCH_PIECES):
                    chunk = slice(start, start + _BATCH_PIECES)
                    yield _pieces_to_batch(
                        pool[chunk], demands[chunk], ids[chunk], offsets[chunk]
                    )

    sharded_df = _assign_shards(
        input_df, num_shards, crowd=math.ceil(_HOT_KEY_FRACTION * pool_pieces)
    )
    num_tasks = min(num_shards, get_shuffle_partitions(input_df.sparkSession))
    partitioned_df = sharded_df.repartitionById(
        num_tasks, (col("shard") % num_tasks).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "shard", xxhash64(*input_df.columns)
    )
    schema = f"example {input_df.schema['example'].dataType.simpleString()}, {_PACKED_SCHEMA}"
    return sorted_df.mapInArrow(pack_shards, schema).withColumnRenamed(
        "example", id_column
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run `pack_sequences` on plain documents, returning pieces with token ids and a checksum."""
    pieces = pack_sequences(
        docs, TextEncoder(vocabulary_path(BYTE_LEVEL_BPE_FILE, tokenizer_dir))
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "token_ids",
    )


def place(demands: np.ndarray, limits: SequenceLimits) -> tuple[np.ndarray, np.ndarray]:
    """Assign a sequence and offset to each piece (row of `demands`). Ties go to the first row."""
    # Weight each dimension by its fraction of sequence capacity and its scarcity in this pool.
    fractions = demands / limits
    weights = np.ascontiguousarray((fractions * fractions.mean(axis=0) / limits).T)
    pending = demands.T.astype(np.int32, order="C")
    sequences, offsets = np.zeros((2, len(demands)), np.int64)

    sequence = 0
    capacity = np.array(limits, np.int32)
    num_pending = len(demands)
    while num_pending:
        fits = (pending <= capacity[:, None]).all(axis=0)
        if not fits.any():
            sequence = sequence + 1
            capacity = np.array(limits, np.int32)
            continue
        best = np.argmax((weights * capacity[:, None]).sum(axis=0) * fits)
        sequences[best], offsets[best] = sequence, limits.tokens - capacity[0]
        capacity -= pending[:, best]
        pending[0, best] = limits.tokens + 1
        num_pending -= 1
    return sequences, offsets


def assemble_sequences(
    pieces: DataFrame, length: int = SequenceLimits().tokens, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with `segment_lengths` and padded `token_ids` and `loss_mask`.

    Expects the output of a single `pack_sequences` call, where each position is filled once and
    only the example id can be null. `loss_mask` is included only if present in the input. Other
    columns are ignored, and empty input gives empty output.
    """
    paddings = {"token_ids": pad_id.to_bytes(4, "little"), "loss_mask": b"\0"}
    paddings = {
        name: padding for name, padding in paddings.items() if name in pieces.columns
    }
    segment = struct("offset", "length", *paddings)
    sorted_segments = sort_array(collect_list(segment))
    sequences = pieces.groupBy("sequence_id").agg(sorted_segments.alias("all"))
    padded_columns = [
        rpad(
            aggregate(col("all")[name], lit(b""), lambda acc, x: concat(acc, x)),
            length * len(padding),
            lit(padding),
        ).alias(name)
        for name, padding in paddings.items()
    ]
    return sequences.select(
        "sequence_id", col("all.length").alias("segment_lengths"), *padded_columns
    )


def _assign_shards(df: DataFrame, num_shards: int, crowd: int) -> DataFrame:
    """Add `shard` and `copies` columns giving the number of copies of each row per shard.

    Hash partitioning cannot separate identical rows. To avoid skew, ids with more than `crowd` rows
    are treated as hot keys: their duplicates are aggregated, map-side first, and then distributed
    round-robin across the shards.
    """
    base_shard = pmod(xxhash64(*df.columns), lit(num_shards))
    key = xxhash64("example").alias("key")
    single_copy_columns = [
        *df.columns,
        lit(1).cast("long").alias("copies"),
        base_shard.alias("shard"),
    ]
    hot_keys, num_hot_keys = stage_and_count(
        df.groupBy(key).count().filter(col("count") > crowd)
    )
    if not num_hot_keys:
        return df.select(single_copy_columns)

    flagged_df = join_lookup(df.select("*", key), hot_keys, ["key"], "left")
    hot_row_counts = flagged_df.filter(isnotnull("count")).groupBy(df.columns).count()
    shard_offsets = F.sequence(lit(0), least("count", lit(num_shards)) - 1)
    copies = expr(f"(count - turn - 1) div {num_shards} + 1")
    distributed_df = hot_row_counts.withColumn("turn", explode(shard_offsets)).select(
        *df.columns, copies, (base_shard + col("turn")) % num_shards
    )
    return (
        flagged_df.filter(isnull("count"))
        .select(single_copy_columns)
        .union(distributed_df)
    )


def _iter_pieces(
    records: Iterable[tuple[pa.Scalar, ...]],
    encode: Callable[[str], np.ndarray],
    limits: SequenceLimits,
    end_id: int,
) -> Iterator[_Piece]:
    for example, text, spans, copies, _ in records:
        ids, loss_mask = _tokenize(text.as_py(), spans.as_py(), encode, end_id)
        for _ in range(copies.as_py()):
            start = 0
            while start < len(ids):
                cum_loss_tokens = np.cumsum(loss_mask[start : start + limits.tokens])
                end = start + int(
                    np.searchsorted(cum_loss_tokens, limits.loss_tokens, side="right")
                )
                yield _Piece(
                    example, start, len(ids), ids[start:end], loss_mask[start:end]
                )
                start = end


def _tokenize(
    text: str,
    spans: list[dict] | None,
    encode: Callable[[str], np.ndarray],
    end_id: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and a loss mask, encoding spans separately so no token straddles one."""
    boundaries = [pos for span in spans or () for pos in (span["start"], span["end"])]
    parts = [
        encode(text[start:end]) for start, end in pairwise([0, *boundaries, len(text)])
    ]
    in_loss_span = [spans is None or i % 2 == 1 for i in range(len(parts))]
    parts.append(np.array([end_id], np.uint32))
    in_loss_span.append(spans is None)
    return np.concatenate(parts, dtype="<u4"), np.repeat(
        in_loss_span, [len(part) for part in parts]
    )


def _pieces_to_batch(
    pieces: list[_Piece],
    demands: np.ndarray,
    sequence_ids: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "example": pa.array(
                [piece.example for piece in pieces], pieces[0].example.type
            ),
            "start": [piece.start for piece in pieces],
            "length": demands[:, 0],
            "example_tokens": [piece.example_tokens for piece in pieces],
            "loss_tokens": demands[:, 2],
            "sequence_id": sequence_ids,
            "offset": offsets,
            "token_ids": [piece.ids.tobytes() for piece in pieces],
            "loss_mask": [piece.bears_loss.tobytes() for piece in pieces],
        }
    )
