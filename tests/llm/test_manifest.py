from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col

from lapledger.llm import queries
from lapledger.llm.manifest import Manifest, proof_digest, root_from_proof
from lapledger.llm.merkle_tree import TreeShape, hash_parent
from tests.compare import collect_sorted_rows
from tests.llm import samples
from tests.llm.brute_force import build_merkle_proofs, sha256_hex


def table(spark, rows):
    return samples.with_clashing_columns(
        spark.createDataFrame(rows, samples.DOCUMENTS_SCHEMA)
    )


def assert_matches_brute_force(proofs, rows, fan_out):
    check_columns = root_from_proof(col("leaf"), col("proof")), proof_digest(
        col("proof")
    )
    actual = proofs.select(
        "doc_id", "leaf", "subroot", "root", "proof", *check_columns
    ).collect()
    expected = [
        (
            *proof,
            proof.root,
            sha256_hex(*[side for step in proof.steps for side in step]),
        )
        for proof in build_merkle_proofs(rows, fan_out)
    ]
    assert sorted(actual, key=lambda row: row[1:]) == sorted(
        expected, key=lambda row: row[1:]
    )


def test_slot_resumes_from_hash_midstate_without_left_siblings():
    digest, slots = hash_parent([b"one", b"two", b"three"])
    assert digest.decode() == sha256_hex("onetwothree")
    for _ in range(2):
        resumed_digests = [
            slot._replace(left=None).resume(b"X").decode() for slot in slots
        ]
        assert resumed_digests == [
            sha256_hex("Xtwothree"),
            sha256_hex("oneXthree"),
            sha256_hex("onetwoX"),
        ]


@pytest.mark.parametrize(
    "shape, huge", [(TreeShape(2, 2), True), (TreeShape(3, 1), False)]
)
def test_varied_tree_sizes_and_edge_case_rows_match_brute_force(
    spark, as_if_huge, shape, huge
):
    sizes = {
        None: 1,
        "": 2,
        "Z": 3,
        "a": 4,
        "é": 5,
        "￿": 9,
        "😀": 16,
        "en": 17,
        "de": 33,
    }
    rows = [
        (7 * i % 40, "x", lang, "web", 1) for lang, n in sizes.items() for i in range(n)
    ]
    texts = [*samples.EDGE_CASE_TEXTS, "-", "é" * 2_000_000]
    rows += [(-i // 2, text, "odd", None, None) for i, text in enumerate(texts)]
    rows += [(None, "no id", "odd", "", 5)] * 12
    with as_if_huge() if huge else nullcontext():
        result = Manifest.build(table(spark, rows), shape).verify(
            table(spark, rows[::-1])
        )
        assert_matches_brute_force(result.filter("verified"), rows, shape.fan_out)


def test_saved_manifest_reports_status_of_each_document(spark, tmp_path):
    rows = [(i, f"text {i}", "en", "web", 6) for i in range(5)]
    Manifest.build(table(spark, rows), TreeShape(3, 1)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    expected_proofs = build_merkle_proofs(rows, 3)
    assert manifest.root() == expected_proofs[0].root

    # Simulate tampering: edited text, a changed language, a deleted row, a duplicate and a new row.
    text_changed = (1, "text !", "en", "web", 6)
    lang_changed = (2, "text 2", "de", "web", 6)
    tampered_rows = [
        rows[0],
        text_changed,
        lang_changed,
        rows[4],
        rows[4],
        (9, "new", "fr", None, None),
    ]
    result = manifest.verify(table(spark, tampered_rows))
    assert collect_sorted_rows(
        result.select("doc_id", "lang", "status", "verified", "folded_root")
    ) == [
        (0, "en", "intact", True, manifest.root()),
        (1, "en", "changed", False, expected_proofs[1].fold(text_changed)),
        (2, "en", "changed", False, expected_proofs[2].fold(lang_changed)),
        (3, "en", "missing", False, None),
        (4, "en", "added", False, None),
        (4, "en", "intact", True, manifest.root()),
        (9, "fr", "added", False, None),
    ]


@pytest.mark.parametrize("doc_id", [7, None])
def test_change_does_not_flag_other_rows_with_same_id(spark, doc_id):
    rows = [(doc_id, f"text {i % 9}", "en", "web", 6) for i in range(12)]
    # Simulate tampering: edit one row and delete one copy of a duplicated row.
    tampered_rows = [*rows[1:8], (doc_id, "edited", "en", "web", 6), *rows[9:]]
    result = Manifest.build(table(spark, rows)).verify(table(spark, tampered_rows))
    status_counts = collect_sorted_rows(result.groupBy("status").count())
    assert status_counts == [("changed", 1), ("intact", 10), ("missing", 1)]
    expected_leaves = sorted(
        (proof.leaf,) for proof in build_merkle_proofs([rows[0], rows[8]], 2)
    )
    assert (
        collect_sorted_rows(result.filter("NOT verified").select("leaf"))
        == expected_leaves
    )


def test_proofs_for_selected_documents_match_full_result(spark):
    rows = [(i % 37, f"text {i}", [None, "en"][i % 2], "web", 6) for i in range(40)]
    manifest = Manifest.build(table(spark, rows), TreeShape(2, 2))
    selected_docs = table(
        spark, [(doc_id, None, None, None, None) for doc_id in (2, 2, 20, 99, None)]
    )
    expected = collect_sorted_rows(manifest.proofs().filter("doc_id IN (2, 20)"))
    assert (
        collect_sorted_rows(manifest.proofs(selected_docs)) == expected
        and len(expected) == 3
    )
    assert manifest.proofs(selected_docs.limit(0)).collect() == []


def test_diffs_two_releases_using_only_manifests(spark):
    unchanged = [
        (i, "same", lang, "web", 4) for i, lang in enumerate([None, None, "de", "en"])
    ]
    text_changed, lang_changed, deleted = [
        (doc_id, "old", "en", "web", 3) for doc_id in (10, 11, None)
    ]
    revised = [(10, "new", "en", "web", 3), (11, "old", "fr", "web", 3), unchanged[2]]
    old_manifest = Manifest.build(
        table(spark, [*unchanged, text_changed, lang_changed, deleted])
    )
    new_manifest = Manifest.build(table(spark, [*unchanged, *revised]))

    def hash_leaf(row):
        return build_merkle_proofs([row], 2)[0].leaf

    assert collect_sorted_rows(old_manifest.changes(new_manifest)) == [
        (None, hash_leaf(deleted), None, "missing"),
        (2, None, hash_leaf(unchanged[2]), "added"),
        (10, hash_leaf(text_changed), hash_leaf(revised[0]), "changed"),
        (11, hash_leaf(lang_changed), hash_leaf(revised[1]), "changed"),
    ]
    assert old_manifest.changes(old_manifest).collect() == []


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    (row,) = (
        Manifest.build(table(spark, [(12, "é", None, "", None)])).proofs().collect()
    )
    assert (
        row.leaf == row.subroot == row.root == sha256_hex("2:120:--2:é")
        and row.proof == []
    )
    empty_manifest = Manifest.build(table(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(table(spark, [])).collect() == []
    )


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = [tuple(row.values()) for row in samples.read_rows(data_dir, "documents")]
    assert_matches_brute_force(queries.manifest_proofs(spark, data_dir), rows, 2)
