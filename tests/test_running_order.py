"""Tests that position log analyses keep partition sizes bounded regardless of log size."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from lapledger.plans.timeline import running_order
from tests.plans import explain_plan, setting

UPDATE_COUNT = 1_000_000


@pytest.fixture
def log(spark):
    """Yield a log of 1,000 ten-car sessions in which every update changes the car's position."""
    with setting(spark, "spark.lapledger.taskRows", "20000"):
        yield spark.range(UPDATE_COUNT, numPartitions=4).selectExpr(
            "id AS seq",
            "id div 1000 AS session_key",
            "id % 10 AS driver_number",
            "int(id % 3 + 1) AS position",
            "timestamp_seconds(id) AS recorded_at",
        )


def test_stints_use_bounded_partition_sizes(log):
    stats_df = (
        running_order.compute_position_stints(log)
        .groupBy(spark_partition_id())
        .agg(F.sum("updates"))
    )
    partition_sizes = [size for _, size in stats_df.collect()]
    assert sum(partition_sizes) == UPDATE_COUNT
    assert max(partition_sizes) < 50_000


def test_snapshots_use_bounded_partition_sizes(log):
    snapshots_df = running_order.build_quarter_snapshots(log)
    assert re.search(
        r"hashpartitioning\(session_key[^)]*, 50\)", explain_plan(snapshots_df)
    )
    assert snapshots_df.count() == 1_000 * 10 * 4
    car_df = snapshots_df.filter("session_key = 0 AND driver_number = 0").orderBy(
        "quarter_no"
    )
    assert [row.position for row in car_df.collect()] == [1, 2, 3, 1]
