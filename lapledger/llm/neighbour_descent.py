"""NN-descent search for links: pairs of vectors that meet a cosine similarity threshold.

Based on Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic
similarity measures" (2011). Every node keeps a list of its nearest neighbours so far. In each pass,
a local join compares a node's forward and reverse neighbours with each other and updates their
lists. The lists are initialised from the leaves of random projection trees, and a few new trees in
every pass prevent premature convergence. Nodes are shuffled to the local joins as sketches.

A list that contains only links is saturated and may be missing more, so it grows with every further
link. A node that outgrows the maximum list size is marked dense. From then on it only keeps
connectivity edges (ties) to the nodes that it links with, and the links within each connected
component are counted exactly without being materialised (see `dense_groups`).

Once the lists have converged, the links of some probe nodes are audited against a full scan, and
the search continues if recall is too low.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    log2,
    posexplode,
    row_number,
    when,
)

from lapledger.llm.cliques import CLIQUES_SCHEMA
from lapledger.llm.dense_groups import (
    LINK_COUNTS_SCHEMA,
    DenseLinks,
    count_component_links,
)
from lapledger.llm.recall import ProbeConfig, RecallAudit
from lapledger.llm.sketches import Sketches
from lapledger.llm.tiles import assign_tiles, map_tiles
from lapledger.llm.vectors import (
    CODE_BITS,
    CANDIDATES_SCHEMA,
    local_join,
    projection_codes,
)
from lapledger.operators.graphs import connected_components
from lapledger.operators.joins import LookupTable, join_lookup
from lapledger.operators.keyed import union_by_name, union_with_label
from lapledger.runtime import (
    IterationScope,
    run_with_metrics,
    run_concurrently,
    stage,
    stage_and_count,
)
from lapledger.sources.tables import create_empty_df

logger = logging.getLogger(__name__)

# Nodes are compared in groups keyed by `anchor` and `cell`. Tree leaves have positive cell ids.
_NEIGHBOURHOOD = 0
# A neighbour within this multiple of the threshold angle counts as a near miss.
_NEAR_MISS = 1.25


class LinkSearchResult(NamedTuple):
    """The result of a link search.

    `counts` has each linked `node`'s number of `links` and, as `partners`, its neighbours' total
    copies. `ties` has enough edges to span every connected component. Only the `listed` links were
    materialised as rows, and pairs within `cliques` were never compared. `recall` is None if
    `linked_probes` is zero.
    """

    counts: DataFrame
    ties: DataFrame
    listed: DataFrame
    cliques: DataFrame
    recall: float | None
    linked_probes: int


@dataclass(frozen=True)
class NeighbourDescent:
    """NN-descent search for links with a cosine similarity of at least `threshold`.

    A list holds `list_size` neighbours within `horizon` times the threshold angle, and grows up to
    `longest_list` with links. The search stops once at most a `settled` fraction of the links found
    are new in a pass, and the audit reaches `target_recall`. After `max_passes` it accepts
    `min_recall`, and raises an error below that.
    """

    threshold: float = 0.93
    list_size: int = 8
    longest_list: int = 24
    horizon: float = 2.5
    first_trees: int = 4
    trees_per_pass: int = 2
    leaf_rows: int = 512
    tile_rows: int = 2_048
    probing: ProbeConfig = ProbeConfig()
    target_recall: float = 0.99
    min_recall: float = 0.9
    settled: float = 0.01
    max_passes: int = 30

    def find_links(self, nodes: DataFrame) -> LinkSearchResult:
        """Find the links among staged `nodes` and audit their recall.

        Each `node` is a numeric id with a valid `embedding`, and represents `copies` rows. It links
        only within its `block`, whose `block_rows` nodes all have the same dimension.
        """
        audit, sketches = run_concurrently(
            nodes.sparkSession,
            lambda: RecallAudit(nodes, nodes.count(), self.threshold, self.probing),
            partial(Sketches, nodes, self.threshold),
        )
        graph = create_empty_df(
            nodes.sparkSession,
            f"{CANDIDATES_SCHEMA}, is_new boolean, floor float, rank int",
        )
        is_listed_link = ~col("is_dense") & (col("cosine") >= sketches.may_link)
        trees = range(self.first_trees)
        scope = IterationScope(nodes.sparkSession)

        for iteration in range(self.max_passes + 1):
            with scope.step():
                groups = [self._leaves(nodes, trees, audit.centres)]
                groups += [_build_neighbourhoods(graph)] if iteration else []
                candidates = self._compare(
                    stage(union_by_name(groups)), sketches, graph
                )
                graph, metrics = run_with_metrics(
                    stage,
                    self._improved(graph, candidates, sketches.may_link),
                    found=count_if(is_listed_link),
                    new=count_if(is_listed_link & col("is_new")),
                )
            logger.info(
                "pass %d: %d listed link ends, %d new", iteration, *metrics.values()
            )
            trees = range(trees.stop, trees.stop + self.trees_per_pass)
            has_converged = iteration and metrics["new"] <= self.settled * max(
                metrics["found"], 1
            )
            if has_converged or iteration == self.max_passes:
                result = self._exact_links(nodes, graph, sketches, audit)
                logger.info(
                    "recall %s on %d probes with links",
                    result.recall,
                    result.linked_probes,
                )
                if result.recall is None or result.recall >= self.target_recall:
                    return result
        if result.recall < self.min_recall:
            raise RuntimeError(
                f"recall is only {result.recall:.3f}; allow more passes or trees"
            )
        return result

    def _leaves(
        self, nodes: DataFrame, trees: range, centres: dict[int, np.ndarray]
    ) -> DataFrame:
        """Assign each node a leaf per tree. Depth grows with block size; a small block is one leaf."""
        codes_udf = arrow_udf(
            lambda batch: projection_codes(batch, trees, centres), "array<bigint>"
        )
        depth = floor(log2(ceil(col("block_rows") / self.leaf_rows)))
        n_leaves = F.pow(2, depth).cast("long")
        encoded = nodes.select(
            "*", posexplode(codes_udf("embedding")).alias("tree", "code")
        )
        cell = (col("tree") + 1) * 2**CODE_BITS + col("code") % n_leaves
        return encoded.filter((depth > 0) | (col("tree") + trees.start == 0)).select(
            col("block").alias("anchor"),
            cell.alias("cell"),
            "node",
            lit(True).alias("is_new"),
        )

    def _compare(
        self, members: DataFrame, sketches: Sketches, graph: DataFrame
    ) -> DataFrame:
        """Run a local join on the `members` of each group, returning candidate neighbours and ties."""
        group_keys = ["anchor", "cell"]
        # An oversized leaf only provides initial candidates, so it needs no cross-tile comparison.
        compare_across_tiles = col("cell") == _NEIGHBOURHOOD
        tiled = assign_tiles(
            members, group_keys, "node", self.tile_rows, compare_across_tiles
        )

        min_cosine = math.cos(min(self.horizon * math.acos(self.threshold), math.pi))
        defaults = {"floor": min(min_cosine, sketches.may_link), "is_dense": False}
        node_states = graph.filter("rank = 1").select("node", *defaults)
        node_sketches = sketches.table.join(node_states, "node", "left").fillna(
            defaults
        )
        tiled_sketches = LookupTable(node_sketches, ["node"], asked=members).join(tiled)
        list_limits = {"list_size": self.list_size, "longest_list": self.longest_list}
        compare = partial(local_join, threshold=sketches.may_link, **list_limits)
        return map_tiles(tiled_sketches, group_keys, "node", compare, CANDIDATES_SCHEMA)

    def _improved(
        self, graph: DataFrame, candidates: DataFrame, sketch_threshold: float
    ) -> DataFrame:
        """Merge `candidates` into `graph`, keeping each node's top neighbours, links and ties.

        `floor` is the similarity cut-off for new candidates to enter a node's list.
        """
        node_window = Window.partitionBy("node")
        is_link = col("cosine") >= sketch_threshold
        is_at_capacity = count_if(is_link).over(node_window) >= self.longest_list
        kth_cosine = F.max(when(col("rank") == self.list_size, col("cosine"))).over(
            node_window
        )
        return (
            union_with_label("is_new", {False: graph.drop("is_new"), True: candidates})
            .groupBy("node", "neighbour")
            .agg(
                *[F.max(name).alias(name) for name in ("cosine", "is_tie", "is_dense")],
                F.min("is_new").alias("is_new"),
            )
            .withColumn(
                "rank",
                row_number().over(node_window.orderBy(desc("cosine"), "neighbour")),
            )
            .withColumns(
                {
                    "is_dense": F.max("is_dense").over(node_window) | is_at_capacity,
                    "floor": kth_cosine,
                }
            )
            .filter((col("rank") <= self.list_size) | is_link | col("is_tie"))
        )

    def _exact_links(
        self, nodes: DataFrame, graph: DataFrame, sketches: Sketches, audit: RecallAudit
    ) -> LinkSearchResult:
        """Count links within dense components, verify the other listed links, and audit recall."""
        spark = nodes.sparkSession
        edges = graph.filter(col("cosine") >= sketches.may_link)
        dense_links = DenseLinks(
            create_empty_df(spark, LINK_COUNTS_SCHEMA),
            create_empty_df(spark, CLIQUES_SCHEMA),
        )
        dense_edges, dense_edge_count = stage_and_count(
            self._dense_ties(graph, sketches.may_link)
        )
        if dense_edge_count:
            components = connected_components(dense_edges)
            members = stage(
                nodes.select("node", "copies", "embedding").join(components, "node")
            )
            dense_links = count_component_links(members, self.threshold, self.tile_rows)
            for endpoint in ("node", "neighbour"):
                lookup = LookupTable(
                    components.toDF(endpoint, f"{endpoint}_group"),
                    [endpoint],
                    asked=graph,
                )
                edges = lookup.join(edges, "left")
            edges = edges.filter("(node_group = neighbour_group) IS NOT TRUE")

        verified_links = stage(sketches.links_among(edges).distinct())
        directed_edges = verified_links.selectExpr(
            "stack(2, one, other, other, one) AS (node, neighbour)"
        )
        duplicate_counts = nodes.filter("copies > 1").selectExpr(
            "node AS neighbour", "copies"
        )
        weighted_edges = join_lookup(
            directed_edges, duplicate_counts, ["neighbour"], "left"
        ).selectExpr("node", "1L AS links", "coalesce(copies, 1) AS partners")
        totals = [F.sum(name).alias(name) for name in ("links", "partners")]
        counts = stage(
            union_by_name([weighted_edges, dense_links.tallies])
            .groupBy("node")
            .agg(*totals)
        )
        spanning_edges = verified_links.union(
            dense_links.tallies.select("node", "root")
        )
        recall = audit.recall(counts)
        return LinkSearchResult(
            counts,
            spanning_edges,
            verified_links,
            dense_links.cliques,
            recall,
            audit.linked_probes,
        )

    def _dense_ties(self, graph: DataFrame, sketch_threshold: float) -> DataFrame:
        """Return the edges of dense components: ties, and links or near misses to dense nodes."""
        near_threshold = min(
            sketch_threshold, math.cos(_NEAR_MISS * math.acos(self.threshold))
        )
        dense_nodes = graph.filter("is_dense AND rank = 1").selectExpr(
            "node AS neighbour"
        )
        near_edges = graph.filter(~col("is_dense") & (col("cosine") >= near_threshold))
        dense_edges = graph.filter(
            col("is_tie") | col("is_dense") & (col("cosine") >= sketch_threshold)
        )
        return union_by_name(
            [dense_edges, join_lookup(near_edges, dense_nodes, ["neighbour"])]
        ).select("node", "neighbour")


def _build_neighbourhoods(graph: DataFrame) -> DataFrame:
    """Return the forward and reverse neighbours of each anchor node.

    Neighbourhoods with fewer than two members or no new member are skipped: they have no new pairs.
    """
    both_directions = "stack(2, node, neighbour, neighbour, node) AS (anchor, node)"
    edges = graph.filter("NOT is_dense AND cosine IS NOT NULL").selectExpr(
        both_directions, "is_new"
    )
    members = stage(
        edges.groupBy("anchor", "node").agg(F.max("is_new").alias("is_new"))
    )
    is_active = (F.max("is_new") & (count("*") > 1)).alias("is_live")
    active_anchors = (
        members.groupBy("anchor").agg(is_active).filter("is_live").select("anchor")
    )
    return join_lookup(members, active_anchors, ["anchor"]).withColumn(
        "cell", lit(_NEIGHBOURHOOD)
    )
