"""PageRank over race results, with edges from each driver to those who finished ahead of them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, monotonically_increasing_id

from lapledger.operators.joins import LookupTable, join_lookup, resident
from lapledger.operators.keyed import union_by_name
from lapledger.plans.archive import Archive
from lapledger.plans.championship.rivalries import (
    build_head_to_head_pairs,
    collect_race_fields,
)
from lapledger.runtime import IterationScope, run_with_metrics, stage, stage_and_count

DAMPING = 0.85
ITERATIONS = 20


def compute_pagerank(
    archive: Archive, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each driver's PageRank `score`. Scores sum to 1.

    Unbeaten drivers are dangling nodes, so their scores are redistributed uniformly.
    """
    race_fields = stage(collect_race_fields(archive))
    # Every iteration joins and groups all edges, which is much cheaper with numeric node IDs.
    names = race_fields.select(
        explode("cars.driver_name").alias("driver_name")
    ).distinct()
    drivers, node_count = stage_and_count(
        names.withColumn("node", monotonically_increasing_id())
    )
    if not node_count:
        return drivers.select("driver_name", lit(0.0).alias("score"))

    scores = drivers.select("node", lit(1 / node_count).alias("score"))
    loop = IterationScope(drivers.sparkSession)
    with resident(_build_weighted_edges(race_fields, drivers), "node") as join_edges:
        for _ in range(iterations):
            contributions = (
                join_edges(scores)
                .groupBy(col("target").alias("node"))
                .agg((damping * F.sum(col("score") * col("share"))).alias("score"))
            )
            with loop.step():
                contributions, metrics = run_with_metrics(
                    stage, contributions, total=F.sum("score")
                )
            # Uniformly redistribute the mass lost to damping and dangling nodes.
            scores = contributions.withColumn(
                "score", col("score") + (1 - metrics["total"]) / node_count
            )
    return drivers.join(scores, "node").drop("node")


def _build_weighted_edges(race_fields: DataFrame, drivers: DataFrame) -> DataFrame:
    """Build edges weighted by the `share` of each `node`'s losses that were to each `target`."""
    with_ids = pair_counts = stage(
        build_head_to_head_pairs(race_fields).groupBy("loser", "winner").count()
    )
    for name_col, id_col in (("loser", "node"), ("winner", "target")):
        with_ids = LookupTable(
            drivers.toDF(name_col, id_col), [name_col], pair_counts
        ).join(with_ids)
    losses = stage(with_ids.select("node", "target", "count"))
    totals = losses.groupBy("node").agg(F.sum("count").alias("total"))
    edges = join_lookup(losses, totals, ["node"]).selectExpr(
        "node", "target", "count / total share"
    )
    # Zero-weight self-loops keep drivers with no incoming edges in the result.
    return union_by_name(
        [edges, drivers.selectExpr("node", "node AS target", "0D AS share")]
    )
