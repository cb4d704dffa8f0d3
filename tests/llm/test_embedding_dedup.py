from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapledger.llm import queries
from lapledger.llm.embedding_dedup import find_embedding_groups
from lapledger.llm.neighbour_descent import NeighbourDescent
from lapledger.llm.sampling import uniform_hash
from lapledger.runtime import new_run_path, stage
from tests.compare import collect_sorted_rows
from tests.llm import samples
from tests.llm.brute_force import find_connected_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_clustered_vectors(cluster_specs, dimensions=32):
    """Return shuffled random vectors with one Gaussian cluster per (size, noise) pair."""
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=dimensions) + noise * rng.normal(size=(size, dimensions))
        for size, noise in cluster_specs
    ]
    return rng.permutation(np.concatenate(clusters))


def brute_force_adjacency(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & np.equal.outer(labels, labels)
        & (np.eye(len(unit_vectors)) == 0)
    )


def search(spark, vectors, labels, **settings):
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    return (
        find_embedding_groups(df, NeighbourDescent(**settings))
        .toArrow()
        .sort_by("vec_id")
    )


def test_pairs_and_clusters_exceeding_neighbour_list_size_match_brute_force(spark):
    # Exact duplicates, two tight clusters, and a looser cluster about half of which forms a clique.
    cluster_specs = [(300, 0), (700, 0.1), (40, 0.1), (700, 0.19)]
    vectors = generate_clustered_vectors(
        [(1, 0)] * 1_500 + [(2, 0.15)] * 150 + cluster_specs
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    adjacency = brute_force_adjacency(vectors, labels)
    result = search(spark, vectors, labels)
    component_ids = find_connected_components(range(len(vectors)), adjacency)
    assert result["n_links"].to_pylist() == adjacency.sum(axis=1).tolist()
    assert result["component_id"].to_pylist() == component_ids
    assert result["kept"].to_pylist() == [
        i == component_id for i, component_id in enumerate(component_ids)
    ]


def test_descent_alone_finds_links_near_threshold_and_reports_true_recall(spark):
    vectors = generate_clustered_vectors([(150, 0.28)] * 6)
    labels = np.zeros(len(vectors), int)
    expected_degrees = brute_force_adjacency(vectors, labels).sum(axis=1)
    weak_init = {"first_trees": 2, "trees_per_pass": 0, "leaf_rows": 8, "tile_rows": 32}
    result = search(spark, vectors, labels, **weak_init, target_recall=0.9, settled=inf)
    degrees = result["n_links"].to_numpy()
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.9 * expected_degrees.sum()
    recall = (
        degrees[expected_degrees > 0] / expected_degrees[expected_degrees > 0]
    ).mean()
    assert result["audited_recall"][0].as_py() == pytest.approx(recall)

    with pytest.raises(RuntimeError, match="recall is only"):
        search(spark, vectors, labels, **weak_init, max_passes=0)


def test_near_duplicate_links_are_counted_but_not_materialized(spark):
    vectors = generate_clustered_vectors([(1, 0)] * 2_000 + [(3_000, 0.05)])
    nodes = spark.createDataFrame(
        [(i, vector, 1, 0, len(vectors)) for i, vector in enumerate(vectors.tolist())],
        "node bigint, embedding array<float>, copies bigint, block bigint, block_rows bigint",
    )
    links = NeighbourDescent().find_links(stage(nodes))
    assert (links.listed.count(), links.recall) == (0, 1)
    assert collect_sorted_rows(links.cliques.groupBy("clique_rows").count()) == [
        (3_000, 3_000)
    ]


def test_loose_cluster_link_counts_are_exact_without_materializing_pairs(spark):
    vectors = generate_clustered_vectors([(5_000, 0.21)], dimensions=64)
    labels = np.zeros(5_000, int)
    adjacency = brute_force_adjacency(vectors, labels)
    staging_dir = Path(new_run_path(spark, "any")).parent
    existing_files = set(staging_dir.glob("stage-*/*.parquet"))
    result = search(spark, vectors, labels)
    assert result["n_links"].to_pylist() == adjacency.sum(axis=1).tolist()
    assert (
        set(result["component_id"].to_pylist()) == {0}
        and 0.8 < adjacency.mean() < 0.999
    )
    new_files = set(staging_dir.glob("stage-*/*.parquet")) - existing_files
    assert (
        0
        < sum(pq.read_metadata(path).num_rows for path in new_files)
        < 100 * len(vectors)
    )


def test_audit_samples_probes_until_rare_pairs_are_found(spark):
    vectors = np.random.default_rng(0).normal(size=(30_000, 32))
    unprobed_ids = (
        spark.range(len(vectors))
        .filter(uniform_hash("id") > 0.1)
        .toArrow()["id"]
        .to_numpy()
    )
    original_ids, duplicate_ids = unprobed_ids[:300].reshape(2, -1)
    vectors[duplicate_ids] = vectors[original_ids] + 0.2 * vectors[duplicate_ids]
    result = search(spark, vectors, np.zeros(len(vectors), int))
    assert (
        result["audited_probes"][0].as_py() >= 100
        and result["audited_recall"][0].as_py() >= 0.9
    )
    assert result["n_links"].to_numpy().sum() >= 0.99 * 300


def test_audit_reports_null_recall_without_links(spark):
    result = search(
        spark, generate_clustered_vectors([(1, 0)] * 200), np.zeros(200, int)
    )
    assert {tuple(row.values())[-3:] for row in result.to_pylist()} == {(True, None, 0)}


def test_pairs_at_threshold_boundary_are_classified_exactly(spark):
    rng = np.random.default_rng(0)
    cosines = 0.93 + np.tile([1e-12, -1e-12, 1e-4, -1e-4], 25)
    planes = [np.linalg.qr(rng.normal(size=(48, 2)))[0].T for _ in cosines]
    pairs = [
        [[1, 0], [cosine, (1 - cosine**2) ** 0.5]] @ plane
        for cosine, plane in zip(cosines, planes)
    ]
    result = search(spark, np.concatenate(pairs), np.arange(2 * len(pairs)) // 20)
    assert result["n_links"].to_pylist() == np.repeat(cosines > 0.93, 2).tolist()


def test_handles_edge_case_vectors(spark, as_if_huge):
    cases = [
        ((None, [1.0, 0.0], 1), 0, None),
        ((1, [1.0, 0.0], 1), 3, 1),
        ((2, [1e200, 0.0], 1), 3, 1),
        ((3, [1e-200, 0.0], 1), 3, 1),
        ((4, [1.0, 0.39], 1), 4, 1),
        ((5, [1.0, 0.40], 1), 1, 1),
        ((6, [1.0, 0.0], 2), 0, 6),
        ((7, [1.0, 0.0, 0.0], 1), 0, 7),
        ((8, [1.0, 0.0], None), 0, 8),
        ((9, [1.0, 0.0], None), 0, 9),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    cases += [((i, vector, 1), 0, i) for i, vector in enumerate(invalid_vectors, 10)]
    rows = [row for row, _, _ in cases]
    df = spark.createDataFrame([*rows, rows[1], (6, [1.0, 0.0], 1)], VECTORS_SCHEMA)
    with as_if_huge():
        result = collect_sorted_rows(
            find_embedding_groups(samples.with_clashing_columns(df))
        )
    assert result == [
        (row[0], n_links, component_id, row[0] == component_id, 1.0, 5)
        for row, n_links, component_id in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_embedding_groups(spark.createDataFrame([], VECTORS_SCHEMA)).collect() == []
    )


def test_query_matches_brute_force(spark, data_root, tmp_path):
    table = pq.read_table(f"{data_root}/sf0.001/embeddings.parquet")
    rows = table.to_pylist()
    rng = np.random.default_rng(0)
    # Add synthetic duplicates of a few vectors, from exact to just below the similarity threshold.
    for i in range(90):
        vector = np.array(rows[i % 9]["embedding"])
        perturbed = vector + i / 200 * vector.std() * rng.normal(size=len(vector))
        rows.append(rows[i % 9] | {"vec_id": -1 - i, "embedding": perturbed.tolist()})
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), tmp_path / "embeddings.parquet"
    )

    ids, vectors, labels = zip(*sorted(tuple(row.values()) for row in rows))
    adjacency = brute_force_adjacency(
        np.array(vectors, np.float32).astype(float), labels
    )
    result = collect_sorted_rows(queries.embedding_duplicates(spark, str(tmp_path)))
    expected = zip(
        ids, adjacency.sum(axis=1), find_connected_components(ids, adjacency)
    )
    assert [row[:3] for row in result] == list(expected) and adjacency.sum() > 400
