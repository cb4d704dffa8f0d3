"""Helpers for processing a task's Arrow batches in slices to bound memory usage."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lapledger.llm.text import null_to_empty

SLICE_BYTES = 4 * 2**20


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to a text column a few megabytes at a time, passing nulls as empty strings."""

    @arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return apply_in_slices(null_to_empty(text))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of roughly `target_bytes` without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield slice(start, end)


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's run id, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def steps(lengths: np.ndarray) -> np.ndarray:
    """Return each element's offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always True."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into blobs, so each range shuffles as one row."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(blobs: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack blobs into values and offsets. Inverse of `to_blobs`."""
    content, byte_offsets = flatten_utf8(blobs)
    return content.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table], table.column_names
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: each has an `index` into `distinct` and a source `text` index."""

    distinct: pa.Array
    index: np.ndarray
    text: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    text_idx = pc.list_parent_indices(word_lists).filter(is_word)
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), text_idx.to_numpy()
    )
