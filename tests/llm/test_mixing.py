import random
from collections import Counter, defaultdict
from contextlib import nullcontext

import pytest
from pyspark.sql.functions import array, col, lit

from lapledger.llm import queries
from lapledger.llm.mixing import mix, repeat_copies, with_sampling_keys
from tests.compare import collect_sorted_rows
from tests.llm import samples


def compute_expected_targets(sizes):
    """Compute per-source targets, redistributing excess budget until no source exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + i % 3 for i, name in enumerate(names)}
    capped_targets = {}
    while True:
        budget_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if weight * budget_per_weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: weight * budget_per_weight for name, weight in weights.items()
            }
        for name in over_cap:
            capped_targets[name] = 3 * sizes[name]
            del weights[name]


def group_by_source(rows):
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.source].append(row)
    return grouped


@pytest.mark.parametrize("huge", [False, True])
def test_mix_samples_full_epochs_then_prefix_in_key_order(spark, as_if_huge, huge):
    rng = random.Random(0)
    sources = (
        ["hot"] * 300 + ["B", "a", "\uffff"] * 20 + [None] * 60 + ["", "😀", "é"] * 3
    )
    rows = [
        (i, "word " * rng.randrange(30), source) for i, source in enumerate(sources)
    ]
    rows += [(None, None, "void"), (None, "", "void"), (None, "no id", "hot")]
    with as_if_huge() if huge else nullcontext():
        result = group_by_source(
            mix(with_sampling_keys(samples.documents(spark, rows))).collect()
        )

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = compute_expected_targets(sizes)
    assert sum(map(len, result.values())) == len(rows)
    assert sum(targets[name] == 3 * sizes[name] for name in sizes) > 3
    for source, source_rows in result.items():
        epochs, remaining = divmod(targets[source], sizes[source] or 1)
        for row in sorted(source_rows, key=lambda row: row.sampling_key):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert row.copies == epochs + (row.size / 2 < remaining) <= 3
            remaining -= row.size


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = samples.documents(spark, [(i, "word") for i in range(9_000)])
    quality = array(lit(4), lit(1), lit(None))[col("doc_id") % 3]
    sampled = repeat_copies(mix(with_sampling_keys(docs, quality=quality), share=0.05))
    counts = Counter(row.doc_id % 3 for row in sampled.collect())
    assert counts.total() == 450 and counts[2] == 0
    assert 3 < counts[0] / counts[1] < 5


def test_budget_cutoff_can_fall_between_duplicate_rows(spark):
    rows = (
        [(1, "same", "a")] * 600
        + [(2, "other", "b")] * 300
        + [(3, "w " * 300_000, "c")]
    )
    docs = samples.with_clashing_columns(samples.documents(spark, rows))
    mixed = mix(with_sampling_keys(docs), {"a": 1, "b": 3}, share=1_000 / 300_900)
    epoch_counts = repeat_copies(mixed).groupBy("source", "epoch", "key").count()
    assert collect_sorted_rows(epoch_counts) == [
        ("a", 0, "extra", 250),
        ("b", 0, "extra", 300),
        ("b", 1, "extra", 300),
        ("b", 2, "extra", 150),
    ]


def test_mix_is_independent_of_partitioning(spark):
    rows = [(i, samples.generate_prose(i, i % 40), f"s{i % 5}") for i in range(300)]
    docs = samples.documents(spark, rows)
    single_partition, multi_partition = (
        collect_sorted_rows(mix(with_sampling_keys(docs.repartition(count))))
        for count in (1, 7)
    )
    assert single_partition == multi_partition


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_null_text_yields_zero_copies(spark, rows):
    mixed = mix(with_sampling_keys(samples.documents(spark, rows)))
    assert collect_sorted_rows(mixed.select("size", "target", "copies")) == [
        (0, 0.0, 0)
    ] * len(rows)


def test_query_meets_each_target_within_half_a_document(spark, data_root):
    result = group_by_source(queries.source_mix(spark, f"{data_root}/sf0.01").collect())
    targets = compute_expected_targets(
        {name: sum(row.size for row in result[name]) for name in result}
    )
    for source, source_rows in result.items():
        assert source_rows[0].target == pytest.approx(targets[source])
        deviation = sum(row.taken for row in source_rows) - targets[source]
        assert abs(deviation) <= max(row.size for row in source_rows) / 2
