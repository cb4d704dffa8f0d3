"""Select a representative for each connected component of duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from lapledger.operators.graphs import connected_components
from lapledger.operators.joins import join_lookup
from lapledger.runtime import stage


def add_component_min(
    nodes: DataFrame, links: DataFrame, node_col: str, value_col: str
) -> DataFrame:
    """Add `least`, the minimum `value_col` in each node's connected component, itself included.

    `nodes` must have one row per `node_col`.
    """
    components = connected_components(links).withColumnRenamed("node", node_col)
    linked = stage(
        components.join(nodes.select(node_col, col(value_col).alias("value")), node_col)
    )
    min_values = linked.groupBy("component").agg(F.min("value").alias("least"))
    labels = join_lookup(linked, min_values, ["component"]).select(node_col, "least")
    return nodes.join(labels, node_col, "left").withColumn(
        "least", coalesce("least", value_col)
    )
