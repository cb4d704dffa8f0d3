"""The two document feature views used to train the quality classifier.

The text view uses only the words and characters of the text. The metadata view uses only the
document's provenance and web page metadata. Each view has a few dense features (`figures`) and
sparse hashed word or tag features (`buckets`), of which only the non-empty buckets are stored.
"""

from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    log1p,
    log2,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    size,
    sqrt,
    struct,
    substring_index,
    transform,
    try_divide,
    try_parse_url,
    zeroifnull,
)

from lapledger.llm.batches import (
    changes,
    map_texts,
    lengths_to_run_ids,
    flatten_utf8,
    split_words,
)
from lapledger.llm.co_training import FeatureViews
from lapledger.llm.sampling import uniform_hash
from lapledger.llm.text import occurrences, null_to_empty, extract_words
from lapledger.operators.joins import join_lookup
from lapledger.runtime import stage

WORD_BUCKETS = 2**18
TAG_BUCKETS = 2**18
VIEW_TYPE = "struct<figures: array<float>, buckets: array<int>>"

# Digits, uppercase, lowercase and non-ASCII bytes each form a class. Other bytes get one each.
_BYTE_TRANSLATION = bytes.maketrans(
    (digits + ascii_uppercase + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"0" * 10 + b"A" * 26 + b"a" * 26 + b"\x80" * 128,
)
_BYTE_CLASS = np.unique(list(_BYTE_TRANSLATION), return_inverse=True)[1].astype(
    np.uint8
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def build_document_views(
    docs: DataFrame,
    pages: DataFrame,
    word_buckets: int = WORD_BUCKETS,
    tag_buckets: int = TAG_BUCKETS,
) -> FeatureViews:
    """Build both views for each row, with its `doc_id` and a deterministic sampling key, `lot`.

    `docs` has `text`, `lang`, `source` and `n_chars`, and `pages` has `doc_id`, `url` and `html`.
    A document with no page uses only its own columns. If it has several pages, one is chosen
    deterministically by content. Null text is treated as empty, and text is never truncated. Other
    nulls are distinct feature values. Other columns are ignored, and empty `docs` gives no rows.
    """
    text_view = map_texts(
        col("text"), partial(text_features, buckets=word_buckets), VIEW_TYPE
    )
    text_df = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            "lang",
            "source",
            "n_chars",
            uniform_hash("doc_id", null_to_empty("text")).alias("lot"),
            text_view.alias("features"),
        )
    )
    page_features = pages.groupBy("doc_id").agg(F.min(_page_features()).alias("page"))
    joined_df = join_lookup(text_df.drop("features"), page_features, ["doc_id"], "left")
    metadata_df = joined_df.withColumn("features", _metadata_features(tag_buckets))
    columns = "row", "doc_id", "lot", "features"
    return FeatureViews(text_df.select(*columns), stage(metadata_df.select(*columns)))


def text_features(texts: pa.Array, buckets: int) -> pa.Array:
    """Compute byte class frequencies, length and repetition metrics, and hashed word features."""
    content, bounds = flatten_utf8(texts)
    words, num_texts = split_words(texts), len(texts)
    sizes = np.diff(bounds)
    word_counts = np.bincount(words.text, minlength=num_texts)

    is_first = changes(np.sort(words.text * len(words.distinct) + words.index))
    repeats_previous = (np.diff(words.index, prepend=-1) == 0) & (
        np.diff(words.text, prepend=-1) == 0
    )
    features = np.column_stack(
        [
            _sqrt_frequencies(
                lengths_to_run_ids(sizes),
                _BYTE_CLASS[content],
                num_texts,
                int(_BYTE_CLASS.max()) + 1,
            ),
            _sqrt_frequencies(words.text, is_first, num_texts, 2),
            _sqrt_frequencies(words.text, repeats_previous, num_texts, 2),
            np.log1p(word_counts),
            np.log1p(sizes / np.maximum(word_counts, 1)),
        ]
    )
    offsets = np.arange(num_texts + 1, dtype=np.int32) * features.shape[1]
    dense_features = pa.ListArray.from_arrays(
        offsets, features.astype(np.float32).ravel()
    )

    flat_indices = np.sort(
        words.text * buckets + _word_buckets(words.distinct, buckets)[words.index]
    )
    text_ids, bucket_ids = np.divmod(flat_indices[changes(flat_indices)], buckets)
    offsets = np.searchsorted(text_ids, np.arange(num_texts + 1))
    sparse_features = pa.ListArray.from_arrays(offsets, bucket_ids.astype(np.int32))
    return pa.StructArray.from_arrays(
        [dense_features, sparse_features], ["figures", "buckets"]
    )


def _sqrt_frequencies(
    text_ids: np.ndarray, class_ids: np.ndarray, num_texts: int, num_classes: int
) -> np.ndarray:
    """Return the square root of each class's relative frequency per text, to stabilize variance."""
    counts = np.bincount(
        text_ids * num_classes + class_ids, minlength=num_texts * num_classes
    ).reshape(num_texts, num_classes)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _word_buckets(words: pa.Array, buckets: int) -> np.ndarray:
    content, bounds = flatten_utf8(words)
    positions = np.arange(len(content)) - np.repeat(bounds[:-1], np.diff(bounds))
    terms = (content + 256 * positions).astype(np.uint32) * _HASH_MULTIPLIER
    hashes = np.add.reduceat(
        (terms ^ (terms >> 16)) * _HASH_MULTIPLIER, bounds[:-1], dtype=np.uint32
    )
    return hashes.astype(np.int64) * buckets >> 32


def _page_features() -> Column:
    """Extract URL tags and dense size, URL depth and title features. The body is not parsed."""
    url = null_to_empty("url")
    html = null_to_empty("html")
    title = regexp_extract(html, r"(?i)<title[^<>]*>([^<]*)", 1)
    host = lower(try_parse_url(url, lit("HOST")))
    tags = {
        "scheme": try_parse_url(url, lit("PROTOCOL")),
        "host": host,
        "site": substring_index(host, ".", -2),
        "domain": substring_index(host, ".", -1),
        "has_query": url.contains("?"),
    }
    dense_features = [
        log1p(length(html)) / 10,
        log1p(occurrences(url, "/")),
        sqrt(try_divide(occurrences(title, r"\p{Lu}"), length(title))),
        sqrt(try_divide(occurrences(title, r"[^\p{L}\p{N} .,]"), length(title))),
        1
        - try_divide(
            size(array_distinct(extract_words(title))), size(extract_words(title))
        ),
    ]
    return struct(
        _hash_tags(tags).alias("tags"), struct(*dense_features).alias("figures")
    )


def _metadata_features(buckets: int) -> Column:
    page = col("page")
    tags = {
        "lang": col("lang"),
        "source": col("source"),
        "size": floor(log2("n_chars")),
        "has_page": page.isNotNull(),
    }
    hashes = concat(_hash_tags(tags), coalesce(page["tags"], array()))
    sparse_features = array_distinct(transform(hashes, lambda x: pmod(x, lit(buckets))))
    return struct(transform(array("page.figures.*"), zeroifnull), sparse_features).cast(
        VIEW_TYPE
    )


def _hash_tags(tags: dict[str, Column]) -> Column:
    return array(*[F.hash(lit(name), value) for name, value in tags.items()])
