"""Estimate neighbour search recall by running a brute-force search for a sample of probes."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapledger.llm.sampling import uniform_hash
from lapledger.llm.vectors import UnitVectors

_STRIP_ROWS = 512


@dataclass(frozen=True)
class ProbeConfig:
    """Settings for sampling probes until `enough` have a link or `most` have been tried.

    The initial sample of `first` probes suffices when duplicates are common. Each later scan
    samples `per_scan` more.
    """

    first: int = 2_000
    per_scan: int = 8_000
    enough: int = 100
    most: int = 100_000


class RecallAudit:
    """Ground-truth link counts for probes sampled from `num_nodes` nodes.

    `linked_probes` is the number of probes with at least one link. `centres` holds the mean
    directions of the first probes, which the trees also use to choose their splits.
    """

    def __init__(
        self, nodes: DataFrame, num_nodes: int, threshold: float, config: ProbeConfig
    ):
        nodes = nodes.select("node", "block", "embedding")
        sampling_key = uniform_hash("node")
        self._true_links = {}
        self._share = 0.0
        self.centres = {}
        num_sampled, sample_size = 0, config.first
        while (
            num_sampled < min(num_nodes, config.most)
            and len(self._true_links) < config.enough
        ):
            num_sampled += sample_size
            is_probe = (sampling_key >= self._share) & (
                sampling_key < num_sampled / num_nodes
            )
            probes = (
                nodes.filter(is_probe)
                .orderBy(sampling_key)
                .limit(2 * sample_size)
                .toArrow()
            )
            vectors = UnitVectors(probes["embedding"].combine_chunks())
            for _, matrix in vectors.by_dimension():
                self.centres.setdefault(matrix.shape[1], matrix.mean(axis=0))
            self._true_links |= _scan(nodes, probes, vectors, threshold)
            self._share = num_sampled / num_nodes
            sample_size = config.per_scan
        self.linked_probes = len(self._true_links)

    def recall(self, link_counts: DataFrame) -> float | None:
        """Return mean probe recall from the `links` found per `node`; None if no probe has links.

        Probes are weighted equally, so a large group of duplicates cannot hide missed pairs.
        """
        if not self._true_links:
            return None
        found = dict(
            link_counts.filter(uniform_hash("node") < self._share)
            .select("node", "links")
            .collect()
        )
        recalls = [
            min(1, found.get(node, 0) / expected)
            for node, expected in self._true_links.items()
        ]
        return float(np.mean(sorted(recalls)))


def _scan(
    nodes: DataFrame, probes: pa.Table, vectors: UnitVectors, threshold: float
) -> dict[int, int]:
    """Count each probe's links against all nodes in its block, omitting probes with no links."""
    probe_ids = probes["node"].to_numpy()
    probe_blocks = probes["block"].to_numpy()
    by_block = {
        probe_blocks[rows[0]]: (rows, matrix)
        for rows, matrix in vectors.grouped(probe_blocks)
    }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(probe_ids), np.int64)
        for batch in batches:
            batch = batch.filter(np.isin(batch["block"].to_numpy(), probe_blocks))
            node_ids = batch["node"].to_numpy()
            node_blocks = batch["block"].to_numpy()
            for rows, matrix in UnitVectors(batch["embedding"]).grouped(node_blocks):
                probe_rows, probe_matrix = by_block[node_blocks[rows[0]]]
                for start in range(0, len(rows), _STRIP_ROWS):
                    chunk = slice(start, start + _STRIP_ROWS)
                    is_linked = probe_matrix @ matrix[chunk].T >= threshold
                    counts[probe_rows] += (
                        is_linked
                        & (probe_ids[probe_rows, None] != node_ids[rows[chunk]])
                    ).sum(axis=1)
        yield pa.record_batch(
            {"node": probe_ids[counts > 0], "links": counts[counts > 0]}
        )

    partial_counts = nodes.mapInArrow(count_links, "node bigint, links bigint")
    return dict(partial_counts.groupBy("node").sum("links").collect())
