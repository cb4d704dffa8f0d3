"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each
iteration merges every node into its neighbour with the lowest hash. This removes a constant
fraction of the nodes for any topology, so even a long chain takes O(log n) iterations, and the
edge count never grows. No component is ever collected into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lapledger.operators.joins import LookupTable
from lapledger.runtime import stage, stage_and_count

_EXTRA_HOPS = 3


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with a `component`, the id of a member node.

    Nodes that have only self-loops are omitted.
    """
    edges, edge_count = stage_and_count(_distinct_links(input_edges))
    contractions = []
    while edge_count:
        leaders = stage(_choose_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges, edge_count = stage_and_count(
            _distinct_links(_replace_with_leaders(edges, leaders, "one", "other"))
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "leader")
    for leaders in reversed(contractions):
        labels = stage(_replace_with_leaders(leaders, labels, "leader"))
    return labels.withColumnRenamed("leader", "component")


def _distinct_links(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    canonical_edges = edges.select(
        least(*endpoints).alias("one"), greatest(*endpoints).alias("other")
    )
    return canonical_edges.filter(col("one") != col("other")).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("draw"), col(node_col).alias("node")
        )

    candidates = edges.select(
        explode(array("one", "other")).alias("node"),
        least(build_sort_key("one"), build_sort_key("other")).alias("offer"),
    )
    leaders = stage(candidates.groupBy("node").agg(F.min("offer").node.alias("leader")))
    # Follow the leader pointers for a few more hops to merge more nodes per iteration.
    leader_lookup = LookupTable(
        leaders.toDF("leader", "next"), ["leader"], asked=leaders
    )
    for _ in range(_EXTRA_HOPS):
        leaders = leader_lookup.join(leaders).selectExpr("node", "next AS leader")
    return leaders


def _replace_with_leaders(
    df: DataFrame, leaders: DataFrame, *columns: str
) -> DataFrame:
    """Replace the node in each of `columns` with its leader, if it has one."""
    relabelled = df
    for column in columns:
        joined = LookupTable(leaders.toDF(column, "_leader"), [column], df).join(
            relabelled, "left"
        )
        relabelled = joined.withColumn(column, coalesce("_leader", column)).select(
            df.columns
        )
    return relabelled
