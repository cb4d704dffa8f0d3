"""8-bit quantized vectors (sketches), for a search that shuffles each vector many times.

Quantization introduces a small angular error, which is measured. By the triangle inequality, the
angle between two sketches is within twice the maximum error of the angle between their vectors.
Sketches therefore resolve almost every pair, and only pairs near the threshold need full vectors.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, zeroifnull

from lapledger.llm.vectors import UnitVectors
from lapledger.operators.joins import LookupTable, join_lookup
from lapledger.runtime import run_with_metrics, stage, stage_and_count

# Cosine similarity between sketches is computed in single precision.
_ROUNDING_TOLERANCE = 1e-4


class Sketches:
    """Quantized embeddings, stored in a staged `table` with one `sketch` per `node`.

    If two sketches have a cosine similarity below `may_link`, their vectors are below `threshold`.
    """

    def __init__(self, nodes_df: DataFrame, threshold: float):
        self._vectors = nodes_df.select("node", "embedding")
        self._threshold = threshold
        quantize_udf = arrow_udf(
            lambda batch: UnitVectors(batch).rounded(), "sketch binary, error double"
        )
        self.table, metrics = run_with_metrics(
            lambda df: stage(df.select("node", "rounded.sketch")),
            nodes_df.select("node", quantize_udf("embedding").alias("rounded")),
            error=zeroifnull(F.max("rounded.error")),
        )
        angle = math.acos(threshold)
        margin = 2 * metrics["error"]
        self.may_link = math.cos(min(angle + margin, math.pi)) - _ROUNDING_TOLERANCE
        self._must_link = math.cos(max(angle - margin, 0)) + _ROUNDING_TOLERANCE

    def links_among(self, edges_df: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with `one` < `other`. May contain duplicates.

        Each input edge has a `node`, a `neighbour` and the `cosine` similarity of their sketches.
        """
        pair_exprs = [
            "least(node, neighbour) AS one",
            "greatest(node, neighbour) AS other",
        ]
        accepted_df = edges_df.filter(col("cosine") > self._must_link)
        borderline_df = edges_df.filter(
            col("cosine").between(self.may_link, self._must_link)
        )
        return accepted_df.selectExpr(*pair_exprs).union(
            self._confirmed(borderline_df.selectExpr(*pair_exprs))
        )

    def _confirmed(self, borderline_df: DataFrame) -> DataFrame:
        """Return the pairs whose original vectors meet the threshold in double precision."""
        pairs_df, count = stage_and_count(borderline_df.distinct())
        if not count:
            return pairs_df
        nodes_df = pairs_df.select(
            explode(array(*pairs_df.columns)).alias("node")
        ).distinct()
        vectors_df = stage(join_lookup(self._vectors, nodes_df, ["node"]))
        joined_df = pairs_df
        for key in pairs_df.columns:
            joined_df = LookupTable(
                vectors_df.toDF(key, f"{key}_vector"), [key], asked=pairs_df
            ).join(joined_df)
        cosine_udf = arrow_udf(
            lambda left, right: UnitVectors(left).dots(UnitVectors(right)), "double"
        )
        matched_df = joined_df.filter(
            cosine_udf("one_vector", "other_vector") >= self._threshold
        )
        return matched_df.select(*pairs_df.columns)
