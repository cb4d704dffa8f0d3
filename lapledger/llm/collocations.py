"""Mine collocations: phrases whose words occur together far more often than apart.

Words are counted first, and frequent words are assigned ids by frequency rank. Each text block then
looks up its distinct words with a join, which avoids broadcasting the vocabulary, and shuffles its
phrase counts to their tiles (see `pair_tiles`). All counts are exact and cover every text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from lapledger.llm.batches import flatten_utf8, slice_by_bytes, to_blobs
from lapledger.llm.blocks import TextBlocks
from lapledger.llm.pair_tiles import (
    PHRASE_COUNTS_SCHEMA,
    TILE_ENTRIES_SCHEMA,
    Tiling,
    count_tile,
)
from lapledger.llm.text import null_to_empty
from lapledger.operators.joins import LookupTable, join_lookup
from lapledger.operators.keyed import union_by_name
from lapledger.operators.ordered import row_number, running_sum, ordered_scan
from lapledger.runtime import run_with_metrics, stage

UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000

# Both sets delimit words. Breaks also delimit segments, which phrases cannot cross.
_SPACES, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_BYTE_CLASSES = bytes((byte in _SPACES) + 2 * (byte in _BREAKS) for byte in range(256))
_WORD_KEYS = ["lang", "word"]


@dataclass(frozen=True)
class CollocationConfig:
    """Candidates have up to `max_words` words and at least `min_count` occurrences.

    A candidate is dropped if a longer one containing it accounts for at least `absorbed_percent` of
    its occurrences. `block_bytes` and `tile_phrases` control partitioning and do not affect results.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    block_bytes: int = 8 * 2**20
    tile_phrases: int = 2**18


def find_collocations(
    docs: DataFrame,
    settings: CollocationConfig = CollocationConfig(),
    top: int | None = None,
) -> DataFrame:
    """Return each language's collocations with a one-based `rank` by `score`, count and text.

    A `phrase` occurs `a` times among the `n` words of its `lang`. For each split into two parts that
    occur `l` and `r` times, the score is `a**2 / (l * r)` in integer millionths. The lowest-scoring
    split is used, with ties going to the first. If `top` is set, all phrases are still counted and
    scored, but only the first `top` per language are returned.

    Texts are read in full, ASCII letters are lowercased, and phrases do not cross punctuation or
    line breaks. A null text is treated as empty, and a null language as `und`. Duplicate rows are
    each counted. Other columns are ignored, and empty input gives empty output.
    """
    if settings.max_words < 2 or settings.min_count < 1:
        raise ValueError("a candidate needs at least two words and one occurrence")
    rows = docs.select(
        xxhash64("doc_id", "lang").alias("lot"),
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    partial_counts = rows.drop("lot").mapInArrow(
        _count_words, "lang string, word binary, f bigint"
    )
    frequent_count = when(col("f") >= settings.min_count, col("f"))
    words, metrics = run_with_metrics(
        stage,
        partial_counts.groupBy(_WORD_KEYS).agg(F.sum("f").alias("f")),
        occurrences=F.sum(frequent_count),
    )
    vocabulary = _rank_words(words.filter(frequent_count.isNotNull()))
    tiling = _build_tiling(
        vocabulary, metrics["occurrences"] or 1, settings.tile_phrases
    )
    candidates = stage(_count_phrases(rows, vocabulary, tiling, settings))

    scored = union_by_name(
        _score_candidates_by_length(candidates, vocabulary, settings.max_words)
    )
    phrases = scored.join(_max_superphrase_counts(candidates), "ids", "left").filter(
        isnull("longer") | (100 * col("longer") < settings.absorbed_percent * col("f"))
    )
    sort_key = struct(
        (-col("score")).alias("weaker"), (-col("f")).alias("rarer"), "phrase"
    )
    phrases = stage(phrases.drop("ids", "longer")).withColumn("order", sort_key)
    if top is not None:
        phrases = stage(_filter_top_phrases(phrases, top))
    totals = LookupTable(
        words.groupBy("lang").agg(F.sum("f").alias("n")), ["lang"], asked=phrases
    )
    ranked = ordered_scan(phrases, ["lang"], ["order"], rank=row_number())
    return totals.join(
        ranked if top is None else ranked.filter(col("rank") <= top)
    ).select("lang", "rank", "phrase", col("f").alias("a"), "l", "r", "n", "score")


def association_score(joint: Column, left: Column, right: Column) -> Column:
    """Return `joint**2 / (left * right)` in integer millionths; exact for counts up to 1e15."""
    joint, left, right = (
        count.cast("decimal(16, 0)") for count in (joint, left, right)
    )
    return call_function("div", joint * joint * MAX_SCORE, left * right)


class _EncodedWords(NamedTuple):
    """The `distinct` (language, word) pairs, plus each token's `index` and segment id (`piece`)."""

    distinct: pa.Table
    index: np.ndarray
    piece: np.ndarray


def _split(batch: pa.RecordBatch) -> _EncodedWords:
    content, offsets = flatten_utf8(batch["text"])
    text = np.insert(content, offsets, ord("\n")).tobytes().lower()
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(np.diff(byte_classes == 0)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(text.translate(None, _SPACES + _BREAKS), np.uint8)
    words = to_blobs(word_bytes, np.r_[0, np.cumsum(ends - starts)]).dictionary_encode()

    langs = batch["lang"].dictionary_encode()
    words_per_text = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    lang = np.repeat(langs.indices.to_numpy().astype(np.int64), words_per_text)
    packed_keys = pa.array(lang << 32 | words.indices.to_numpy()).dictionary_encode()
    lang, word = np.divmod(packed_keys.dictionary.to_numpy(), 2**32)
    distinct = pa.table(
        [langs.dictionary.take(lang), words.dictionary.take(word)], _WORD_KEYS
    )
    breaks = np.bincount(np.searchsorted(starts, np.flatnonzero(byte_classes == 2)))
    return _EncodedWords(
        distinct, packed_keys.indices.to_numpy(), np.cumsum(breaks)[:-1]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], CollocationConfig.block_bytes):
            words = _split(batch[chunk])
            yield from words.distinct.append_column(
                "f", [np.bincount(words.index)]
            ).to_batches()


def _rank_words(words: DataFrame) -> DataFrame:
    """Add `id`, the rank from 1 by descending frequency, and `mass`, the cumulative frequency."""
    ranked = ordered_scan(
        words.withColumn("rarity", -col("f")),
        [],
        ["rarity", *_WORD_KEYS],
        id=row_number(),
        mass=running_sum(col("f")),
    )
    return stage(ranked.select(*_WORD_KEYS, "f", col("id").cast("int"), "mass"))


def _build_tiling(vocabulary: DataFrame, occurrences: int, tile_phrases: int) -> Tiling:
    """Build the tiling, collecting at most one row per band: O(sqrt(corpus size)) rows."""
    bands = math.ceil(math.sqrt(occurrences / tile_phrases))
    start_band, end_band = (
        expr(f"({offset}) * {bands} div {occurrences}")
        for offset in ("mass - f", "mass")
    )
    boundaries = sorted(
        vocabulary.select("id", end_band - start_band)
        .filter(end_band > start_band)
        .collect()
    )
    return Tiling(
        np.array(
            [word_id for word_id, count in boundaries for _ in range(count)], np.int32
        )
    )


def _count_phrases(
    rows: DataFrame, vocabulary: DataFrame, tiling: Tiling, settings: CollocationConfig
) -> DataFrame:
    """Return the word `ids` and the frequency `f` of every candidate phrase."""

    def build_requests(block: pa.RecordBatch) -> pa.Table:
        words = _split(block).distinct
        slots = words.append_column("slot", [np.arange(len(words), dtype=np.int32)])
        return slots.append_column("block", [pa.repeat(block["block"][0], len(words))])

    def aggregate_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield count_tile(
            batches, key[0].as_py(), settings.min_count, 4 * settings.tile_phrases
        )

    blocks = TextBlocks(rows, "lot", settings.block_bytes)
    # Words are deduplicated per block, so even the most frequent is not a hot key in this join.
    requests = blocks.visit(
        build_requests, "lang string, word binary, slot int, block bigint"
    )
    responses = requests.join(vocabulary, _WORD_KEYS).select("block", "slot", "id")
    build_entries = partial(
        _build_tile_entries, tiling=tiling, max_words=settings.max_words
    )
    entries = blocks.revisit(responses, build_entries, TILE_ENTRIES_SCHEMA)
    return entries.groupBy("words", "tile").applyInArrow(
        aggregate_tile, PHRASE_COUNTS_SCHEMA
    )


def _build_tile_entries(
    block: pa.RecordBatch, answers: pa.RecordBatch, tiling: Tiling, max_words: int
) -> pa.Table:
    """Group a block's phrases by tile.

    Phrases that contain an out-of-vocabulary word cannot be frequent and are skipped.
    """
    words = _split(block)
    id_by_slot = np.zeros(len(words.distinct), np.int32)
    id_by_slot[answers["slot"].to_numpy()] = answers["id"].to_numpy()
    ids = id_by_slot[words.index]
    can_extend = np.append(
        (ids[:-1] > 0) & (ids[1:] > 0) & (np.diff(words.piece) == 0), False
    )
    starts, tables = np.arange(len(ids)), []
    for length in range(2, max_words + 1):
        starts = starts[can_extend[starts + length - 2]]
        tables.append(
            tiling.entries([ids[starts + offset] for offset in range(length)])
        )
    return pa.concat_tables(tables)


def _score_candidates_by_length(
    candidates: DataFrame, vocabulary: DataFrame, max_words: int
) -> list[DataFrame]:
    """Add `lang`, `phrase` and the lowest-scoring split, returning one DataFrame per length.

    Every subphrase of a candidate is itself a candidate or a vocabulary word.
    """
    words = vocabulary.selectExpr(
        "array(id) AS ids", "lang", "string(word) AS phrase", "f"
    )
    by_length = [words]
    for length in range(2, max_words + 1):
        rows = ngrams = candidates.filter(F.size("ids") == length)
        splits = []
        for split in range(1, length):
            left, right = f"left_{split}", f"right_{split}"
            for name, start, size in (
                (left, 1, split),
                (right, split + 1, length - split),
            ):
                part = F.slice("ids", start, size)
                subphrases = by_length[size - 1].selectExpr(
                    "ids AS part", f"(lang, phrase, f) AS {name}"
                )
                lookup = LookupTable(
                    subphrases, ["part"], ngrams.withColumn("part", part)
                )
                rows = lookup.join(rows.withColumn("part", part))
            counts = col(left)["f"].alias("l"), col(right)["f"].alias("r")
            score = association_score(col("f"), *counts).alias("score")
            splits.append(struct(score, lit(split).alias("cut"), *counts))
        phrase = concat_ws(" ", "left_1.phrase", "right_1.phrase").alias("phrase")
        scored = rows.withColumn("weakest", array_min(array(*splits)))
        by_length.append(
            stage(scored.select("ids", "left_1.lang", phrase, "f", "weakest.*"))
        )
    return by_length[1:]


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return `longer`, the highest count among candidates that extend each phrase by one word."""
    parts = array(*[F.slice("ids", start, F.size("ids") - 1) for start in (1, 2)])
    subphrases = candidates.filter(F.size("ids") > 2).select(
        explode(parts).alias("ids"), "f"
    )
    return subphrases.groupBy("ids").agg(F.max("f").alias("longer"))


def _filter_top_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """Keep the `top` highest-scoring phrases per language, including ties.

    A window partition has one row per score, so at most `MAX_SCORE` + 1 for any number of phrases.
    """
    by_score = Window.partitionBy("lang").orderBy(desc("score"))
    cutoffs = (
        phrases.groupBy("lang", "score")
        .count()
        .withColumn("ahead", F.sum("count").over(by_score) - col("count"))
        .filter(col("ahead") < top)
        .groupBy("lang")
        .agg(F.min("score").alias("lowest"))
    )
    return (
        join_lookup(phrases, cutoffs, ["lang"]).filter("score >= lowest").drop("lowest")
    )
