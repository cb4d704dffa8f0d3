"""A Merkle manifest of a corpus: one root digest, and an inclusion proof for each document.

Each language has a tree whose leaves are its documents, ordered by `doc_id`. The roots of those
trees (subroots), ordered by language with nulls first, are the leaves of a top-level tree. Texts
are hashed map-side, so only digests are shuffled. Numbering and hashing are distributed across
tasks, so a language can be of any size.
"""

from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from lapledger.llm.merkle_tree import (
    PROOF_TYPE,
    TreeShape,
    descend,
    assign_subtrees,
    build_tiers,
)
from lapledger.operators.keyed import join_null_safe
from lapledger.operators.ordered import row_number, ordered_scan
from lapledger.runtime import stage

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest() -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<bytes>:<value>`, or `-` if null."""
    values = [col(field).cast("string") for field in LEAF_FIELDS]
    length_prefixed = [concat(octet_length(value), lit(":"), value) for value in values]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, to verify a document without the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's siblings, level by level and from left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


@dataclass(frozen=True)
class Manifest:
    """A corpus's Merkle `leaves`, with each subtree's proof, `subroot` and `root` in `branches`."""

    leaves: DataFrame
    branches: DataFrame
    shape: TreeShape

    @classmethod
    def build(cls, docs: DataFrame, shape: TreeShape = TreeShape()) -> Self:
        """Build a manifest from the `LEAF_FIELDS` of every row of `docs`, including the full text.

        Other columns are ignored. Null and empty fields hash differently. Null ids sort first,
        rows that share an id are ordered by digest, and each duplicate row gets its own leaf.
        Empty input gives no leaves and no root.
        """
        leaves = stage(
            _with_row_number(
                _stage_leaf_digests(docs), ["tree"], ["doc_id", "digest"], "position"
            )
        )
        *lower_tiers, subroots = build_tiers(shape, leaves)
        languages = subroots.selectExpr("tree AS lang", "digest", "'' AS tree")
        *upper_tiers, root = build_tiers(
            shape, stage(_with_row_number(languages, [], ["lang"], "position"))
        )

        root_proof = root.withColumns(
            {"root": col("digest"), "proof": array().cast(PROOF_TYPE)}
        )
        extend_proofs = partial(descend, shape)
        subroot_proofs = reduce(
            extend_proofs, reversed(upper_tiers), root_proof
        ).selectExpr(
            "lang AS tree", "0L AS position", "digest AS subroot", "root", "proof"
        )
        return cls(
            leaves,
            stage(reduce(extend_proofs, reversed(lower_tiers[1:]), subroot_proofs)),
            shape,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        shape = TreeShape(
            **spark.read.json(f"{path}/summary").first()["shape"].asDict()
        )
        tables = [
            spark.read.parquet(f"{path}/{name}") for name in ("leaves", "branches")
        ]
        return cls(*tables, shape)

    def save(self, path: str) -> None:
        """Write to a new directory. The `summary`, which contains the root, is written last."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.branches.write.parquet(f"{path}/branches")
        shape = struct(
            *[lit(value).alias(name) for name, value in asdict(self.shape).items()]
        )
        summary = self.leaves.sparkSession.range(1, numPartitions=1).select(
            lit(self.root()).cast("string").alias("root"), shape.alias("shape")
        )
        summary.write.json(f"{path}/summary")

    def root(self) -> str | None:
        return next((row.root for row in self.branches.select("root").take(1)), None)

    def proofs(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return each leaf's `doc_id`, `lang`, `leaf`, `subroot`, `root` and `proof`.

        If `doc_ids` is given, only leaves matching its `doc_id` column are returned, and only
        their subtrees are hashed. Ids are deduplicated, and null or unknown ids are ignored.
        """
        branches, leaves = self.branches, self.leaves
        if doc_ids is not None:
            requested_ids = stage(doc_ids.select("doc_id").distinct())
            leaves = assign_subtrees(self.shape, leaves)
            join_keys = ["tree", "subtree"]
            subtrees = stage(
                leaves.join(requested_ids, "doc_id", "semi")
                .select(join_keys)
                .distinct()
            )
            leaves = join_null_safe(leaves, subtrees, join_keys, "semi").drop("subtree")
            roots = subtrees.withColumnRenamed("subtree", "position")
            branches = join_null_safe(branches, roots, roots.columns, "semi")
        leaf_proofs = descend(self.shape, branches, leaves).selectExpr(
            "doc_id", "tree AS lang", "digest AS leaf", "subroot", "root", "proof"
        )
        return (
            leaf_proofs
            if doc_ids is None
            else leaf_proofs.join(requested_ids, "doc_id", "semi")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify `docs` against the manifest, returning the `proofs` columns and a result per leaf.

        `folded_root` is the root recomputed from the current row with the leaf's id and the stored
        siblings, so a change fails only its own row. A row is `verified` if this equals the root.
        Its `status` is `intact`, `changed`, `missing` from `docs`, or `added` (it has no leaf).
        Among rows with duplicate or null ids, intact rows are matched to their own leaves, and the
        rest are paired in digest order. Other columns are ignored.
        """
        paired = _match_leaves(_with_row_id(self.leaves), _stage_leaf_digests(docs))
        existing = paired.filter("old IS NOT NULL").selectExpr(
            "old.*", "new.digest AS replacement"
        )
        added = paired.filter("old IS NULL").select("new.doc_id", "new.tree")
        recomputed = descend(self.shape, self.branches, existing.drop("_row"))

        is_verified = (col("folded") == col("root")).eqNullSafe(True)
        status = when(is_verified, "intact").otherwise(
            _change_type("digest", "replacement")
        )
        return recomputed.unionByName(added, allowMissingColumns=True).select(
            "doc_id",
            col("tree").alias("lang"),
            col("digest").alias("leaf"),
            "subroot",
            "root",
            "proof",
            col("folded").alias("folded_root"),
            is_verified.alias("verified"),
            status.alias("status"),
        )

    def changes(self, newer: Self) -> DataFrame:
        """Diff against a newer release, returning `doc_id`, `old_leaf`, `new_leaf` and `status`.

        Leaves are paired as in `verify`, and intact ones are omitted. No text is needed, and
        languages with the same subroot in both releases are filtered out before the shuffle.
        """
        old_subroots, new_subroots = (
            manifest.branches.select("tree", "subroot") for manifest in (self, newer)
        )
        unchanged = stage(old_subroots.intersect(new_subroots).select("tree"))
        old, new = (
            _with_row_id(join_null_safe(manifest.leaves, unchanged, ["tree"], "anti"))
            for manifest in (self, newer)
        )
        diff = _match_leaves(old, new).filter("old.digest IS DISTINCT FROM new.digest")
        return diff.select(
            coalesce("old.doc_id", "new.doc_id").alias("doc_id"),
            col("old.digest").alias("old_leaf"),
            col("new.digest").alias("new_leaf"),
            _change_type("old", "new").alias("status"),
        )


def _change_type(old_col: str, new_col: str) -> Column:
    return (
        when(isnull(old_col), "added")
        .when(isnull(new_col), "missing")
        .otherwise("changed")
    )


def _match_leaves(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair leaves as `old` and `new` structs, matching first on digest and then on `doc_id`."""
    by_digest = _join_one_to_one(old, new, ["digest"], ["_row"])
    unmatched_old = by_digest.filter("new IS NULL").select("old.*")
    unmatched_new = by_digest.filter("old IS NULL").select("new.*")
    by_id = _join_one_to_one(
        unmatched_old, unmatched_new, ["doc_id"], ["digest", "_row"]
    )
    return by_digest.filter("old IS NOT NULL AND new IS NOT NULL").union(by_id)


def _join_one_to_one(
    old: DataFrame, new: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Full outer join on `keys` and the row number per key, so each row matches at most once."""
    left, right = (
        ordered_scan(df, keys, order_by, copy=row_number()).select(
            struct(*keys, "copy").alias("key"), struct(*df.columns).alias(side)
        )
        for side, df in (("old", old), ("new", new))
    )
    return stage(left.join(right, "key", "full").drop("key"))


def _with_row_id(leaves: DataFrame) -> DataFrame:
    """Use `position` as the `_row` id. Duplicate leaves share a tree, so their positions differ."""
    return leaves.withColumn("_row", col("position"))


def _stage_leaf_digests(docs: DataFrame) -> DataFrame:
    """Stage the leaf digests so that `_row`, the tiebreaker for duplicates, is stable across reads."""
    return stage(
        docs.select(
            "doc_id",
            col("lang").alias("tree"),
            leaf_digest().alias("digest"),
            monotonically_increasing_id().alias("_row"),
        )
    )


def _with_row_number(
    df: DataFrame, keys: list[str], order_by: list[str], output_col: str
) -> DataFrame:
    """Number the rows of each group from 0. If present, `_row` breaks ties and is then dropped."""
    order_by = [*order_by, "_row"] if "_row" in df.columns else order_by
    numbered = ordered_scan(df, keys, order_by, **{output_col: row_number()})
    return numbered.withColumn(output_col, col(output_col) - 1).drop("_row")
