"""Merkle trees of any size, hashed and traversed one subtree at a time.

A node is the SHA-256 of its children's hex digests. A parent saves the hash state (midstate) from
before each child. To recompute the root after replacing a child, hashing resumes from that state
with only the replacement and the right siblings, so left siblings are hashed only once.

A node table has `tree`, zero-based `position` and `digest` columns. Subtrees are contiguous ranges
of positions. Their roots form the next tier, until every tree is reduced to one node.
"""

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lapledger.runtime import stage

# The left and right sibling digests at each level of the path from leaf to root.
PROOF_TYPE = "array<struct<left: string, right: string>>"


class ProofStep(NamedTuple):
    """One level of a proof: the `left` and `right` siblings, and the hash state after `left`."""

    midstate: Any
    left: bytes
    right: bytes

    def resume(self, child: bytes) -> bytes:
        """Return the parent's digest with `child` at this position."""
        state = self.midstate.copy()
        state.update(child + self.right)
        return state.hexdigest().encode()


def hash_parent(children: list[bytes]) -> tuple[bytes, list[ProofStep]]:
    state, steps = hashlib.sha256(), []
    for i, child in enumerate(children):
        steps.append(
            ProofStep(state.copy(), b"".join(children[:i]), b"".join(children[i + 1 :]))
        )
        state.update(child)
    return state.hexdigest().encode(), steps


def fold(digest: bytes, path: Iterable[ProofStep]) -> bytes:
    return reduce(lambda child, step: step.resume(child), path, digest)


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: every `fan_out` nodes share a parent, as does any remainder, even a single node.

    A task processes `subtree_levels` levels at a time. That setting does not affect any digest.
    """

    fan_out: int = 2
    subtree_levels: int = 10

    def __post_init__(self) -> None:
        if self.fan_out < 2 or not 2 <= self.subtree_nodes <= 2**20:
            raise ValueError(
                "a subtree needs a fan-out of 2 or more, and from 2 to 2**20 nodes"
            )

    @property
    def subtree_nodes(self) -> int:
        return self.fan_out**self.subtree_levels


def build_tiers(shape: TreeShape, nodes: DataFrame) -> list[DataFrame]:
    """Return the already staged `nodes` and the tiers above them. The last has each tree's root."""
    tiers, (max_position,) = [nodes], nodes.agg(F.max("position")).first()

    def compute_root(subtree: pa.Table) -> pa.Table:
        root = pa.array(
            [_hash_subtree(shape, subtree.sort_by("position"))[0]], pa.string()
        )
        columns = [subtree["tree"][:1], subtree["subtree"][:1], root]
        return pa.table(columns, ["tree", "position", "digest"])

    while max_position or len(tiers) == 1:
        subtrees = assign_subtrees(
            shape, tiers[-1].select("tree", "position", "digest")
        )
        schema = "tree string, position bigint, digest string"
        tiers.append(
            stage(
                subtrees.groupBy("tree", "subtree").applyInArrow(compute_root, schema)
            )
        )
        max_position = (max_position or 0) // shape.subtree_nodes
    return tiers


def descend(shape: TreeShape, above: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a `proof` to `nodes`, along with the extra columns of their subtree's root in `above`.

    If `nodes` has a `replacement` column, also add `folded`: the root recomputed from that digest.
    """
    inherited_schema = above.drop("tree", "position", "digest", "proof").schema
    has_replacement = "replacement" in nodes.columns
    added_schema = StructType.fromDDL(
        f"proof {PROOF_TYPE}" + ", folded string" * has_replacement
    )

    def add_proofs(subtree: pa.Table, root: pa.Table) -> pa.Table:
        subtree = subtree.sort_by("position")
        steps, paths = _build_proof_paths(shape, subtree, root["proof"][0].as_py())
        siblings = [
            [getattr(step, side) for step in steps] for side in ("left", "right")
        ]
        step_structs = pa.StructArray.from_arrays(
            [pa.array(side, pa.string()) for side in siblings], ["left", "right"]
        )
        columns = dict(zip(subtree.column_names[:-1], subtree.columns))
        columns |= {
            name: pa.repeat(root[name][0], len(paths))
            for name in inherited_schema.names
        }
        offsets = np.arange(len(paths) + 1) * paths.shape[1]
        columns["proof"] = pa.ListArray.from_arrays(
            offsets, step_structs.take(paths.ravel())
        )
        if has_replacement:
            recomputed_roots = [
                digest and fold(digest.encode(), map(steps.__getitem__, path))
                for digest, path in zip(
                    subtree["replacement"].to_pylist(), paths.tolist()
                )
            ]
            columns["folded"] = pa.array(recomputed_roots, pa.string())
        return pa.table(columns)

    subtrees = assign_subtrees(shape, nodes).groupBy("tree", "subtree")
    schema = StructType([*nodes.schema, *inherited_schema, *added_schema]).toNullable()
    return subtrees.cogroup(above.groupBy("tree", "position")).applyInArrow(
        add_proofs, schema
    )


def assign_subtrees(shape: TreeShape, nodes: DataFrame) -> DataFrame:
    """Add each node's `subtree`, which is also the position of that subtree's root."""
    return nodes.withColumn("subtree", expr(f"position div {shape.subtree_nodes}"))


def _hash_subtree(
    shape: TreeShape, subtree: pa.Table
) -> tuple[bytes, list[list[ProofStep]]]:
    """Return a subtree's root digest and the proof steps of the nodes on each level below it."""
    level, levels = [digest.encode() for digest in subtree["digest"].to_pylist()], []
    # Subtrees after the first have neighbours on every level, so even a single node must be
    # hashed up to the full subtree height.
    min_levels = shape.subtree_levels if subtree["subtree"][0].as_py() else 0
    while len(level) > 1 or len(levels) < min_levels:
        sibling_groups = [
            level[i : i + shape.fan_out] for i in range(0, len(level), shape.fan_out)
        ]
        level, steps = map(list, zip(*map(hash_parent, sibling_groups)))
        levels.append([step for siblings in steps for step in siblings])
    return level[0], levels


def _build_proof_paths(
    shape: TreeShape, subtree: pa.Table, above: list[dict]
) -> tuple[list[ProofStep], np.ndarray]:
    """Return all proof steps in and above a subtree, and each node's path as indices into them."""
    _, levels = _hash_subtree(shape, subtree)
    for step in above:
        left = step["left"].encode()
        right = step["right"].encode()
        levels.append([ProofStep(hashlib.sha256(left), left, right)])
    steps, positions = [], np.arange(len(subtree))
    paths = np.empty((len(subtree), len(levels)), np.int64)
    for height, level in enumerate(levels):
        paths[:, height], positions = len(steps) + positions, positions // shape.fan_out
        steps += level
    return steps, paths
