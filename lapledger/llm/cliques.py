"""Find cliques of near-duplicate vectors, whose links can be counted without enumerating pairs.

Two vectors that are both within half the threshold angle of a common direction are within the full
threshold angle of each other. One comparison per member therefore proves that a tight cluster of
any size is fully connected.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from lapledger.llm.vectors import UnitVectors
from lapledger.operators.joins import join_lookup
from lapledger.runtime import stage

CLIQUES_SCHEMA = "node bigint, clique bigint, clique_rows bigint, partners bigint"

_ROUNDING_TOLERANCE = 1e-9


def find_cliques(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each `node` within half the threshold angle of the centroid of its `component`.

    All members of a `clique` are linked to each other. Its id is the smallest member id,
    `clique_rows` is its size, and a node's `partners` is the sum of the other members' `copies`.
    """

    @arrow_udf("array<double>")
    def normalize(vectors: pa.Array) -> pa.Array:
        return UnitVectors(vectors).as_lists()

    normalized = stage(
        nodes.select(
            "node", "copies", "component", normalize("embedding").alias("unit")
        )
    )
    sums = (
        normalized.select("component", posexplode("unit"))
        .groupBy("component", "pos")
        .sum("col")
    )
    centroids = (
        sums.toDF("component", "pos", "total")
        .groupBy("component")
        .agg(
            sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"),
            sqrt(F.sum(col("total") ** 2)).alias("length"),
        )
    )
    products = zip_with("unit", "centre", lambda x, y: x * y)
    dot = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    min_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    near_centroid = join_lookup(normalized, centroids, ["component"]).filter(
        dot > min_cosine * col("length")
    )

    members = stage(near_centroid.select("node", "copies", "component"))
    cliques = members.groupBy("component").agg(
        F.min("node").alias("clique"),
        count("*").alias("clique_rows"),
        F.sum("copies").alias("total"),
    )
    joined = join_lookup(members, cliques, ["component"])
    return stage(
        joined.selectExpr("node", "clique", "clique_rows", "total - copies AS partners")
    )
