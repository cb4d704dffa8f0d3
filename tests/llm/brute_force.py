"""Brute-force reference implementations shared by several tests."""

from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import numpy as np


def find_connected_components(ids, adjacency):
    """Label each ID with the smallest ID in its component, given a boolean adjacency matrix."""
    labels = np.array(ids)
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, labels.max()).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


def sha256_hex(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_merkle_leaf(row):
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *[
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        ]
    )


class MerkleProof(NamedTuple):
    doc_id: int
    leaf: str
    subroot: str
    root: str
    steps: list

    def fold(self, row):
        node = hash_merkle_leaf(row)
        for left, right in self.steps:
            node = sha256_hex(left, node, right)
        return node


def build_merkle_proofs(rows, fan_out):
    """Build the Merkle tree in memory and return each row's proof, ordered by language and ID."""

    def build_tree(level):
        indices, paths = range(len(level)), [[] for _ in level]
        while len(level) > 1:
            groups = [level[i : i + fan_out] for i in range(0, len(level), fan_out)]
            for path, (group_idx, offset) in zip(
                paths, [divmod(i, fan_out) for i in indices]
            ):
                path.append(
                    (
                        "".join(groups[group_idx][:offset]),
                        "".join(groups[group_idx][offset + 1 :]),
                    )
                )
            level, indices = [sha256_hex(*group) for group in groups], [
                i // fan_out for i in indices
            ]
        return level[0], paths

    def sort_key(row):
        return (
            row[2] is not None,
            row[2],
            row[0] is not None,
            row[0],
            hash_merkle_leaf(row),
        )

    lang_groups = [
        list(lang_rows)
        for _, lang_rows in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        build_tree([hash_merkle_leaf(row) for row in lang_rows])
        for lang_rows in lang_groups
    ]
    root, subroot_paths = build_tree([subroot for subroot, _ in subtrees])
    return [
        MerkleProof(
            row[0], hash_merkle_leaf(row), subroot, root, leaf_path + subroot_path
        )
        for lang_rows, (subroot, leaf_paths), subroot_path in zip(
            lang_groups, subtrees, subroot_paths
        )
        for row, leaf_path in zip(lang_rows, leaf_paths)
    ]
