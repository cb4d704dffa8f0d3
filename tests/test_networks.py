"""Tests for connected components, teammate counts and driver/car effects against brute force."""

import random

import numpy as np
import pytest

from lapledger.operators.graphs import connected_components
from lapledger.plans.ratings.queries import driver_and_car_effects
from lapledger.plans.ratings.strengths import fit_strengths
from lapledger.plans.ratings.teammates import count_teammates
from lapledger.plans.reports.sql import NAMED_ENTRIES
from tests.compare import as_tuples, collect_sorted_rows, run_sql
from tests.plans import written_plans


def test_connected_components_on_long_chain_star_and_isolated_pairs(spark):
    chain = random.Random(3).sample(range(3_000), 3_000)
    edges = [*zip(chain, chain[1:]), *[(5_000, leaf) for leaf in range(5_001, 6_000)]]
    edges += [(7_000, 7_001), (7_001, 7_000), (7_002, 7_003), (8_000, 8_000)]

    nodes_by_component = {}
    for node, component in connected_components(spark.createDataFrame(edges)).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(range(3_000)),
        list(range(5_000, 6_000)),
        [7_000, 7_001],
        [7_002, 7_003],
    ]


def test_counts_teammates_in_large_squads_without_pairwise_expansion(spark):
    large_squads_df = spark.range(100_000).selectExpr(
        "string(id) AS driver_name", "explode(array('this year', 'next year')) AS squad"
    )
    small_squad_df = spark.createDataFrame(
        [("1", "small"), ("2", "small"), ("outsider", "small")]
    )
    counts_df = (
        count_teammates(large_squads_df.union(small_squad_df))
        .groupBy("teammates")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [(2, 1), (99_999, 99_998), (100_000, 2)]


@pytest.mark.parametrize("paired_up_to", [0, 4, 100])
def test_teammate_counts_are_independent_of_pairing_threshold(spark, paired_up_to):
    rng = random.Random(4)
    squads = [set(rng.sample(range(40), rng.randint(1, 9))) for _ in range(20)]
    members = [
        (driver, squad_id) for squad_id, squad in enumerate(squads) for driver in squad
    ]
    expected = {
        (driver, len(set().union(*[squad for squad in squads if driver in squad])) - 1)
        for driver, _ in members
    }
    members_df = spark.createDataFrame(members, "driver_name long, squad long")
    assert collect_sorted_rows(count_teammates(members_df, paired_up_to)) == sorted(
        expected
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_effects_approximate_exact_ridge_solution(
    spark, data_root, awkward_dir, tables
):
    data_dir = awkward_dir if tables == "awkward" else f"{data_root}/sf0.01"
    entries = as_tuples(
        run_sql(
            data_dir, f"SELECT driver_name, constructor_name, position {NAMED_ENTRIES}"
        )
    )
    pairs = [(("driver", driver), ("constructor", team)) for driver, team, _ in entries]
    features = sorted({feature for pair in pairs for feature in pair})
    feature_indices = {feature: index for index, feature in enumerate(features)}
    design = np.zeros((len(entries), len(features)))
    for row, pair in enumerate(pairs):
        design[row, [feature_indices[feature] for feature in pair]] = 1
    positions = np.array([entry[2] for entry in entries], dtype=float)
    expected = positions.mean() + np.linalg.solve(
        design.T @ design + 20 * np.eye(len(features)),
        design.T @ (positions - positions.mean()),
    )

    result = collect_sorted_rows(driver_and_car_effects(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*feature, count) for feature, count in zip(features, design.sum(axis=0))
    ]
    np.testing.assert_allclose([row[3] for row in result], expected, rtol=0.01)


def test_fit_strengths_does_not_broadcast(spark):
    schema = "driver1 string, driver2 string, driver1_ahead long, driver2_ahead long"
    with written_plans() as plans:
        strengths_df = fit_strengths(
            spark.createDataFrame([("Ada", "Bo", 3, 1)], schema), iterations=2
        )
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert collect_sorted_rows(strengths_df) == [
        ("Ada", 4, 3, pytest.approx(1.4)),
        ("Bo", 4, 1, pytest.approx(0.625)),
    ]
