"""Deduplicate embeddings using NN-descent similarity links and connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    forall,
    isnotnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from lapledger.llm.groups import add_component_min
from lapledger.llm.neighbour_descent import NeighbourDescent
from lapledger.llm.text import hash128
from lapledger.operators.joins import LookupTable, join_lookup
from lapledger.runtime import stage


def find_embedding_groups(
    vectors: DataFrame, search: NeighbourDescent = NeighbourDescent()
) -> DataFrame:
    """Return one row per `vec_id` with its `n_links`, `component_id` and `kept` flag.

    Two vectors are linked if they have the same `label` and dimension and their cosine similarity
    meets the search threshold. `component_id` is the smallest id in the connected component, and
    only that vector is kept. `audited_recall` is the fraction of true links found for a sample of
    `audited_probes` vectors, or null if no probe has a link. Links among exact duplicates and within
    dense groups are counted but never materialized. `vectors` is read several times, so stage it if
    it is expensive to compute.

    A vector has no links if its id or label is null, or if it is null, empty, zero or has a null or
    non-finite element. Rows are deduplicated by id, keeping the maximum by label and embedding.
    Other columns are ignored, and empty input gives empty output.
    """
    digest = when(_is_valid_vector(), hash128("label", "embedding"))
    rows = _deduplicate_by_id(vectors).withColumn("digest", digest)
    nodes = _distinct_vectors(rows.filter(isnotnull("digest")))
    links = search.find_links(nodes)

    groups = add_component_min(
        nodes.select("node", "digest", "copies"), links.ties, "node", "node"
    )
    component_id = coalesce("least", "vec_id")
    results = groups.join(links.counts, "node", "left")
    return join_lookup(
        rows.select("vec_id", "digest"), results, ["digest"], "left"
    ).select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("partners")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(links.recall).cast("double").alias("audited_recall"),
        lit(links.linked_probes).alias("audited_probes"),
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one row per `vec_id`, shuffling the embeddings only if there are duplicate ids."""
    rows = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    if rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return rows
    content = F.max(struct("label", "embedding")).alias("content")
    return stage(rows.groupBy("vec_id").agg(content).select("vec_id", "content.*"))


def _is_valid_vector() -> Column:
    # NaN sorts above infinity, and a null element makes the whole predicate null.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return isnotnull("vec_id") & isnotnull("label") & is_finite & is_nonzero


def _distinct_vectors(rows: DataFrame) -> DataFrame:
    """Assign a `node` per distinct vector and a `block` per label and dimension, by minimum id."""
    block_keys = ["label", "dimension"]
    rows = rows.withColumn("dimension", size("embedding"))
    min_id = F.min("vec_id").alias("node")
    count = F.count("*")
    distinct = stage(
        rows.groupBy("digest", *block_keys).agg(min_id, count.alias("copies"))
    )
    blocks = distinct.groupBy(*block_keys).agg(
        F.min("node").alias("block"), count.alias("block_rows")
    )
    # Duplicates are matched by digest, so vectors are not shuffled unless very many are duplicated.
    nodes = (
        join_lookup(
            rows,
            stage(distinct.filter("copies > 1").drop(*block_keys)),
            ["digest"],
            "left",
        )
        .filter("node IS NULL OR node = vec_id")
        .selectExpr(
            "vec_id AS node",
            "coalesce(copies, 1) AS copies",
            "digest",
            "embedding",
            *block_keys
        )
    )
    return stage(
        LookupTable(blocks, block_keys, asked=distinct).join(nodes).drop(*block_keys)
    )
