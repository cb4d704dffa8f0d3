"""Mixing sources to target weights, by weighted sampling without replacement.

Based on Efraimidis and Spirakis, "Weighted random sampling with a reservoir" (2006). Each document
draws an exponential key, divided by its quality. A source first contributes as many full epochs as
fit its target, and then documents in key order until their sizes add up to the remainder.

Only keys and sizes are sorted, producing one cut-off per source. The documents themselves are
staged once and not shuffled, unless there are too many sources to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lapledger.llm.sampling import uniform_hash
from lapledger.llm.tables import unnest_row, nest_row
from lapledger.llm.text import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    occurrences,
    null_to_empty,
    places,
)
from lapledger.operators.joins import join_lookup
from lapledger.operators.ordered import row_number, running_sum, ordered_scan
from lapledger.runtime import get_shuffle_partitions, stage, stage_and_count

WEIGHT_CYCLE = (1, 2, 3)
MAX_EPOCHS = 3
_SLICES_PER_TASK = 8

Weights = Sequence[float] | Mapping[str | None, float]


def with_sampling_keys(
    docs: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add the `size` and `sampling_key` columns required by `mix`.

    By default, size is the word count and quality decreases from 1 as the symbol-to-word ratio
    rises. A null size counts as zero, and documents with null or non-positive quality are sampled
    last. A null or empty text has no words, and long texts are not truncated. The random draw
    depends only on `seed`, `doc_id` and `text`, even when null, so reruns are deterministic.
    """
    text = null_to_empty("text")
    size = (
        occurrences(text, WORD_PATTERN)
        if size is None
        else zeroifnull(size).cast("long")
    )
    if quality is None:
        quality = 1 / (1 + occurrences(text, SYMBOL_PATTERN) / (size + 1))
    draw = -log(uniform_hash(lit(seed), "doc_id", text))
    key = coalesce(try_divide(draw, greatest(quality, lit(0))), lit(float("inf")))
    return docs.withColumns({"size": size, "sampling_key": key})


def mix(
    keyed_docs: DataFrame,
    weights: Weights = WEIGHT_CYCLE,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Add each row's `source_size`, its source's `target` and the number of `copies` to emit.

    A `share` of the total `size` is split among the sources by weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed. `weights` is either a
    mapping (unlisted sources get zero) or a sequence cycled over the sources in code point order.

    Documents are never split, so a source misses its target by at most half a document. Rows with
    a null source form one source, which sorts last. A source of size zero contributes nothing.
    Duplicate rows count individually: their keys tie, and the cut-off can fall between them. Other
    columns pass through unless they collide with an output column. Empty input gives empty output.
    """
    source = struct(isnull("source").alias("unnamed"), col("source").alias("name"))
    staged_docs, row_count = stage_and_count(
        nest_row(
            keyed_docs,
            source=source,
            size=col("size"),
            key=col("sampling_key"),
            row_id=monotonically_increasing_id(),
        )
    )
    source_sizes = stage(
        staged_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = stage(
        _with_targets(_with_weights(source_sizes, weights), share, max_epochs)
    )

    # Size the slices so that even a heavily skewed source is sorted across all tasks.
    n_slices = _SLICES_PER_TASK * get_shuffle_partitions(keyed_docs.sparkSession)
    cumulative_sizes = ordered_scan(
        staged_docs.drop("row"),
        ["source"],
        ["key", "row_id"],
        rows_per_slice=row_count // n_slices + 1,
        reached=running_sum(col("size")),
    )
    sort_key = struct("key", "row_id")
    cut_offs = (
        join_lookup(cumulative_sizes, sources, ["source"])
        .filter("reached - size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.max(sort_key).alias("cut_off"))
    )
    return unnest_row(
        join_lookup(staged_docs, sources.join(cut_offs, "source", "left"), ["source"]),
        source_size=col("source_size"),
        target=col("target"),
        copies=col("epochs") + when(sort_key <= col("cut_off"), 1).otherwise(0),
    )


def repeat_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the repeats with a zero-based `epoch`."""
    return mixed_docs.withColumn("epoch", explode(places(col("copies"))))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        name = col("source.name")
        cases = [
            when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    cycle = lit([float(weight) for weight in weights])
    ranked = ordered_scan(sources, [], ["source"], rank=row_number())
    return stage(ranked.withColumn("weight", cycle[(col("rank") - 1) % len(weights)]))


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` and number of full `epochs`, by non-iterative water-filling.

    Sources reach their caps in order of cap / weight. Assuming that only a prefix of them is capped
    gives a candidate size per unit of weight for the rest. No candidate is too high and one is
    exact, so the true level is their maximum.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    prefix_sums = ordered_scan(
        sources.filter(weight > 0).withColumn("full_at", cap / weight),
        [],
        ["full_at", "source"],
        ceilings=running_sum(cap),
        weights=running_sum(weight),
    )
    remaining_size = share * (total_size or 0) - (col("ceilings") - cap)
    remaining_weight = (total_weight or 0) - (col("weights") - weight)
    level = (
        prefix_sums.agg(F.max(try_divide(remaining_size, remaining_weight))).first()[0]
        or 0.0
    )

    target = least(cap.cast("double"), weight * level)
    epochs = zeroifnull(floor(try_divide(target, "source_size")))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
