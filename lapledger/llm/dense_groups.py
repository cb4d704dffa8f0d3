"""Count links within dense groups of vectors, which have too many pairs to materialize.

Each pair of group members is assigned to exactly one tile (see `tiles`), where their vectors are
compared directly. A tile returns one row per member, with its link count in that tile and its root
in a spanning forest, so no stage holds a row per pair. Near-duplicates in a large group can skip
the pairwise comparison with each other entirely (see `cliques`).
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from lapledger.llm.cliques import CLIQUES_SCHEMA, find_cliques
from lapledger.llm.tiles import TileBatch, assign_tiles, map_tiles
from lapledger.llm.vectors import UnitVectors, meetings, union_linked_rows
from lapledger.operators.joins import join_lookup
from lapledger.runtime import stage, stage_and_count
from lapledger.sources.tables import create_empty_df

LINK_COUNTS_SCHEMA = "node bigint, links bigint, partners bigint, root bigint"


class DenseLinks(NamedTuple):
    """Partial link counts (`LINK_COUNTS_SCHEMA`) to sum per node, and the nodes' `cliques`."""

    tallies: DataFrame
    cliques: DataFrame


def count_component_links(
    members: DataFrame, threshold: float, tile_rows: int
) -> DenseLinks:
    """Count exact links per `node` within its `component`; `partners` weights them by `copies`."""
    sizes = members.groupBy("component").count()
    oversized, oversized_count = stage_and_count(
        sizes.filter(col("count") > tile_rows).drop("count")
    )
    cliques = create_empty_df(members.sparkSession, CLIQUES_SCHEMA)
    to_compare = members
    is_host = False
    if oversized_count:
        cliques = find_cliques(
            join_lookup(members, oversized, ["component"]), threshold
        )
        is_host = isnotnull("clique")
        with_cliques = stage(
            members.join(cliques.select("node", "clique"), "node", "left")
        )
        unresolved_components = (
            with_cliques.filter(~is_host).select("component").distinct()
        )
        to_compare = join_lookup(with_cliques, unresolved_components, ["component"])

    tiled = assign_tiles(to_compare, ["component"], "node", tile_rows, is_host=is_host)
    tile_counts = map_tiles(
        tiled,
        ["component"],
        "node",
        partial(_count_tile_links, threshold=threshold),
        LINK_COUNTS_SCHEMA,
    )
    clique_counts = cliques.selectExpr("node", "clique_rows - 1", "partners", "clique")
    return DenseLinks(stage(tile_counts.union(clique_counts)), cliques)


def _count_tile_links(tiles: TileBatch, threshold: float) -> pa.RecordBatch:
    vectors = UnitVectors(tiles.rows["embedding"])
    node = tiles.rows["node"].to_numpy()
    copies = tiles.rows["copies"].to_numpy()
    (links, partners), roots = np.zeros((2, len(node)), np.int64), np.arange(len(node))
    for left, right in meetings(tiles):
        adjacency = vectors.matrix(left) @ vectors.matrix(right).T >= threshold
        adjacency = np.triu(adjacency, 1) if left == right else adjacency
        for rows, columns, matrix in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            duplicated = np.flatnonzero(copies[columns] > 1)
            links[rows] += matrix.sum(axis=1)
            partners[rows] += matrix[:, duplicated] @ (copies[columns][duplicated] - 1)
        union_linked_rows(roots, left, right, adjacency)
    columns = {
        "node": node,
        "links": links,
        "partners": links + partners,
        "root": node[roots],
    }
    return pa.record_batch(columns).filter(links > 0)
