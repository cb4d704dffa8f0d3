import pytest
from pyspark.sql.functions import spark_partition_id

from lapledger.operators.joins import join_lookup, resident
from tests.compare import collect_sorted_rows

ROW_COUNT = 9_000


@pytest.fixture
def rows(spark):
    """Return skewed rows: half share a hot key, a quarter have null keys, and some are unmatched."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN id END AS key", "id"
    )


@pytest.fixture
def table(spark):
    return spark.range(ROW_COUNT // 2).selectExpr("id AS key", "-id AS value")


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_max_partition_rows(df):
    return max(row[1] for row in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_preserves_results(
    rows, table, as_if_huge, uncoalesced, how
):
    expected = collect_sorted_rows(rows.join(table, "key", how))
    with as_if_huge():
        salted_df = join_lookup(rows, table, ["key"], how)
        assert collect_sorted_rows(salted_df) == expected
        assert get_max_partition_rows(rows.join(table, "key", how)) >= ROW_COUNT / 2
        assert get_max_partition_rows(salted_df) < ROW_COUNT / 4


def test_small_lookup_is_broadcast_without_shuffle(rows, table, capsys):
    join_lookup(rows, table, ["key"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_resident_join_reduces_skew_and_preserves_results(
    rows, table, as_if_huge, uncoalesced
):
    with as_if_huge(), resident(rows, "key") as join:
        assert collect_sorted_rows(join(table)) == collect_sorted_rows(
            rows.join(table, "key")
        )
        assert get_max_partition_rows(join(table)) < ROW_COUNT / 4


def test_salting_spreads_duplicate_rows_across_partitions(
    spark, table, as_if_huge, uncoalesced
):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=64).selectExpr(
        "7L + id div 1000000 AS key"
    )
    with as_if_huge():
        assert (
            get_max_partition_rows(join_lookup(duplicates_df, table, ["key"]))
            < ROW_COUNT / 3
        )
