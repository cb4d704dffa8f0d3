import random
from itertools import groupby, takewhile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, signum, spark_partition_id, xxhash64

from lapledger.operators import ordered
from lapledger.runtime import DEFAULT_SLICE_ROWS, SLICE_ROWS_SETTING


def sample_rows():
    """Return rows with one large group, a null key, small groups and sparse sort values."""
    rng = random.Random(1)
    keys = (
        ["long"] * 300 + [None] * 40 + [f"short{number % 25}" for number in range(60)]
    )
    seq_values = rng.sample(range(-(10**6), 10**6), len(keys) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    return [
        (key, rng.randrange(20), seq, rng.choice([1, 1, 1, 1, 2, 3]))
        for key, seq in zip(keys, seq_values)
    ]


def group_and_sort(rows):
    groups = {}
    for row in sorted(rows, key=lambda row: row[1:3]):
        groups.setdefault(row[0], []).append(row)
    return groups


@pytest.fixture(params=[1, 4, 50, DEFAULT_SLICE_ROWS])
def frame(spark, request):
    spark.conf.set(SLICE_ROWS_SETTING, str(request.param))
    yield spark.createDataFrame(
        sample_rows(), "key string, at int, seq long, value int"
    )
    spark.conf.unset(SLICE_ROWS_SETTING)


def test_ordered_scan_is_independent_of_slice_size(frame):
    value = col("value")
    result_df = ordered.ordered_scan(
        frame,
        ["key"],
        ["at", "seq"],
        number=ordered.row_number(),
        total=ordered.running_sum(value),
        greatest=ordered.running_max(col("seq")),
        before=ordered.lag_value(value),
        after=ordered.lead_value(value),
        recent=ordered.trailing_values(value, 5),
        run=ordered.run_number(value),
        ones=ordered.streak_length(value == 1),
    )
    expected = []
    for group in group_and_sort(sample_rows()).values():
        values = [row[3] for row in group]
        for index, row in enumerate(group):
            prefix = values[: index + 1]
            expected.append(
                (
                    *row,
                    index + 1,
                    sum(prefix),
                    max(prefix_row[2] for prefix_row in group[: index + 1]),
                    values[index - 1] if index else None,
                    values[index + 1] if index + 1 < len(values) else None,
                    prefix[::-1][:5],
                    len(list(groupby(prefix))),
                    len(list(takewhile(lambda x: x == 1, reversed(prefix)))),
                )
            )
    expected_by_seq = {row[2]: row for row in expected}
    assert {row.seq: tuple(row) for row in result_df.collect()} == expected_by_seq


def test_global_row_numbers_are_consecutive(frame):
    result_df = ordered.ordered_scan(frame, [], ["seq"], number=ordered.row_number())
    seq_values = sorted(row[2] for row in sample_rows())
    assert sorted((row.number, row.seq) for row in result_df.collect()) == list(
        enumerate(seq_values, 1)
    )


def test_runs_are_merged_across_slices(frame):
    result_df = ordered.collapse_runs(frame, ["key"], ["at", "seq"], "value")
    expected = set()
    for key, group in group_and_sort(sample_rows()).items():
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[3])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        for number, (run, next_at) in enumerate(zip(runs, next_starts), 1):
            expected.add(
                (key, number, run[0][3], len(run), run[0][1], run[-1][1], next_at)
            )
    assert {tuple(row) for row in result_df.collect()} == expected


@pytest.mark.parametrize("extra_copies", [0, 5_000])
def test_ordered_scan_deduplicates_rows(spark, frame, extra_copies):
    duplicates_df = spark.createDataFrame(
        sample_rows()[:1] * extra_copies, frame.schema
    )
    input_df = frame.union(frame.filter("value = 3")).union(duplicates_df)
    result_df = ordered.ordered_scan(
        input_df, ["key"], ["at", "seq"], drop_copies=True, number=ordered.row_number()
    )
    groups = group_and_sort(sample_rows()).values()
    assert sorted((row.seq, row.number) for row in result_df.collect()) == sorted(
        (row[2], number) for group in groups for number, row in enumerate(group, 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        ordered.ordered_scan(
            spark.range(0), [], ["id"], number=ordered.row_number()
        ).collect()
        == []
    )


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(2_000_000).select(
        signum("id").alias("key"), xxhash64("id").alias("seq")
    )
    numbered_df = ordered.ordered_scan(
        df, ["key"], ["seq"], number=ordered.row_number()
    )
    stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("number"), F.max("number")
    )
    _, partition_sizes, max_row_numbers = zip(*stats_df.collect())
    assert max(max_row_numbers) == 1_999_999
    assert max(partition_sizes) < 1_000_000
