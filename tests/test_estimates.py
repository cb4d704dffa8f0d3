"""Validate sketches against exact counts and models against held-out results."""

import json
import shutil
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations_with_replacement
from math import factorial, prod

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from lapledger.plans.championship.sql import CHAMPIONSHIP_PROGRESSION
from lapledger.plans.estimates import learning, queries, sketches, titles
from lapledger.plans.results.sql import MEETING_ENTRIES, QUALIFYING_LAP_TIMES
from tests.compare import as_tuples, assert_same_table, collect_sorted_rows, run_sql
from tests.plans import explain_plan
from tests.tables import write_tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def validate_and_collect(result, data_dir, columns, condition):
    """Check all but the last column against the held-out year's entries and convert to pandas."""
    expected_sql = f"""
    WITH eligible AS (FROM ({MEETING_ENTRIES}) WHERE {condition})
    SELECT season_id, track_code, driver_code, {columns} FROM eligible
    WHERE year = (SELECT max(year) FROM eligible)"""
    table = result.toArrow()
    assert_same_table(
        table.drop_columns(table.column_names[-1]), run_sql(data_dir, expected_sql)
    )
    return table.to_pandas()


def test_approx_distinct_driver_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT track, count(*), count(DISTINCT driver) FROM race_lines
        WHERE track NOTNULL AND driver NOTNULL GROUP BY ROLLUP (track) ORDER BY 1 NULLS FIRST""",
    )
    estimates = collect_sorted_rows(queries.approx_track_drivers(spark, data_dir))
    for estimate, expected in zip(estimates, as_tuples(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert abs(estimate[2] - expected[2]) <= max(2, 0.05 * expected[2])


def test_approx_quantiles_are_observed_lap_times_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT track, list(lap ORDER BY lap)
        FROM (SELECT track, unnest([q1_ms, q2_ms, q3_ms]) AS lap FROM ({QUALIFYING_LAP_TIMES}))
        WHERE lap NOTNULL GROUP BY track ORDER BY track""",
    )
    estimates = collect_sorted_rows(queries.approx_lap_time_quantiles(spark, data_dir))
    for estimate, (track, laps) in zip(estimates, as_tuples(exact), strict=True):
        assert estimate[:2] == (track, len(laps))
        for quantile, lap in zip((0.1, 0.5, 0.9), estimate[2:]):
            ranks = range(bisect_left(laps, lap) + 1, bisect_right(laps, lap) + 1)
            assert (
                min(abs(rank - quantile * len(laps)) for rank in ranks)
                <= 0.01 * len(laps) + 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    # Per 10,000 rows, car 1 has 3,300 updates, car 2 has 21 and car 3 has 9 in session -5.
    updates = spark.range(1_000_000, numPartitions=300).selectExpr(
        "if(id % 10000 < 3330, -5, id) AS session_key",
        "if(id % 10000 < 3300, 1, if(id % 10000 < 3321, 2, 3)) AS driver_number",
    )
    heavy_hitters = collect_sorted_rows(sketches.find_heavy_hitter_cars(updates))
    assert [row[:2] for row in heavy_hitters] == [(-5, 1), (-5, 2)]
    np.testing.assert_allclose(
        [row[2] for row in heavy_hitters], [330_000, 2_100], atol=500
    )


def test_predicted_positions_beat_qualifying_order_baseline(spark, data_dir):
    result = queries.predict_race_position(spark, data_dir)
    rows = validate_and_collect(
        result, data_dir, "quali_position, race_position", "quali_position NOTNULL"
    )
    assert (rows.predicted_position >= 1).all()
    rows = rows.dropna()
    baseline_rmse = root_mean_square(rows.quali_position - rows.race_position)
    assert (
        root_mean_square(rows.predicted_position - rows.race_position)
        <= 0.93 * baseline_rmse
    )


def test_podium_probabilities_beat_baseline_brier_score_and_are_calibrated(
    spark, data_dir
):
    rows = validate_and_collect(
        queries.predict_podium(spark, data_dir),
        data_dir,
        "coalesce(race_position <= 3, false) AS podium",
        "quali_position NOTNULL AND race_status <> 'absent'",
    )
    assert rows.probability.between(0, 1).all()
    assert np.mean(np.square(rows.probability - rows.podium)) <= 0.8 * np.var(
        rows.podium
    )
    assert abs(rows.probability.mean() - rows.podium.mean()) <= 0.03


def test_retirement_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, data_dir
):
    rows = validate_and_collect(
        queries.predict_retirement(spark, data_dir),
        data_dir,
        "race_status = 'not_classified' AS retired",
        "race_status IN ('classified', 'not_classified')",
    )
    mean_rank = rows.probability.rank()[rows.retired].mean()
    assert (mean_rank - (rows.retired.sum() + 1) / 2) / (~rows.retired).sum() >= 0.62
    assert abs(rows.probability.mean() - rows.retired.mean()) <= 0.04


def test_points_forecast_beats_first_half_extrapolation(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    expected = run_sql(
        data_dir,
        f"""WITH standings AS (
            SELECT *, max(round_no) OVER (PARTITION BY season_id) AS n
            FROM ({CHAMPIONSHIP_PROGRESSION})
            JOIN (SELECT season_id, max(year) AS year FROM archive_results GROUP BY ALL)
            USING (season_id) QUALIFY n >= 2)
        SELECT season_id, driver_id, max(total_points) FILTER (round_no = n // 2) AS half_points,
               max(total_points) AS final_points, half_points * n / (n // 2) AS naive
        FROM standings WHERE year = (SELECT max(year) FROM standings)
        GROUP BY season_id, driver_id, n HAVING half_points NOTNULL""",
    )
    result = queries.forecast_season_points(spark, data_dir).toArrow()
    assert_same_table(
        result.drop_columns("predicted_points"), expected.drop_columns("naive")
    )
    rows = result.to_pandas()
    baseline_rows = expected.to_pandas()
    assert (rows.predicted_points >= rows.half_points).all()
    baseline_rmse = root_mean_square(baseline_rows.naive - baseline_rows.final_points)
    assert (
        root_mean_square(rows.predicted_points - rows.final_points)
        <= 0.99 * baseline_rmse
    )


@pytest.mark.parametrize(
    "predict",
    [queries.predict_race_position, queries.predict_podium, queries.predict_retirement],
)
def test_held_out_outcomes_do_not_leak_into_predictions(
    spark, data_root, tmp_path, predict
):
    original_dir = f"{data_root}/sf0.001"
    for name in ("qualifying_lines", "code_lines"):
        shutil.copy(f"{original_dir}/{name}.parquet", tmp_path)
    flip_outcomes_sql = """
    SELECT * REPLACE (CASE WHEN file_name NOT LIKE '%Formula1_2025%' THEN position
                           WHEN position = 'NC' THEN '1' WHEN position SIMILAR TO '[1-9][0-9]?'
                           THEN 'NC' ELSE position END AS position)
    FROM race_lines"""
    pq.write_table(
        run_sql(original_dir, flip_outcomes_sql), tmp_path / "race_lines.parquet"
    )

    before, after = (
        collect_sorted_rows(predict(spark, folder))
        for folder in (original_dir, str(tmp_path))
    )
    assert [row[:3] for row in before] == [row[:3] for row in after]
    assert [row[-2] for row in before] != [row[-2] for row in after]
    np.testing.assert_allclose(
        [row[-1] for row in before], [row[-1] for row in after], rtol=1e-6
    )


def test_track_clusters_are_compact(spark, data_dir):
    expected_sql = f"""
    SELECT track_code, avg(abs(grid_gain)) AS mean_change,
           count(*) FILTER (race_status = 'not_classified')
           / count(*) FILTER (race_status <> 'absent') AS failure_rate
    FROM ({MEETING_ENTRIES}) GROUP BY track_code HAVING count(grid_gain) >= 20"""
    result = queries.cluster_tracks(spark, data_dir).toArrow()
    assert_same_table(result.drop_columns("cluster"), run_sql(data_dir, expected_sql))

    tracks = result.to_pandas()
    features = tracks[["mean_change", "failure_rate"]]
    standardized = (features - features.mean()) / features.std()
    residuals = standardized - standardized.groupby(tracks.cluster).transform("mean")
    assert set(tracks.cluster) == {0, 1, 2, 3}
    assert (
        np.square(residuals.values).sum() <= 0.45 * np.square(standardized.values).sum()
    )


def test_models_fit_twenty_rows_and_fall_back_only_for_constant_or_null_labels(
    spark, caplog
):
    df = spark.range(22).selectExpr("id % 20 * 7 % 10 AS x", "id >= 20 AS held_out")
    features, x = {"feature": col("x")}, col("x")

    def fit_predict(model_fn, label):
        labelled_df = df.withColumn(
            "label", when(~col("held_out"), label.cast("double"))
        )
        return [row[-1] for row in collect_sorted_rows(model_fn(labelled_df, features))]

    assert fit_predict(learning.regress, 100 + 10 * x) == pytest.approx(
        [100, 170], abs=1
    )
    low, high = fit_predict(learning.classify, x >= 5)
    assert low < 0.2 and high > 0.7 and not caplog.messages
    assert fit_predict(learning.classify, lit(1)) == [1, 1]
    assert fit_predict(learning.regress, lit(None)) == [0, 0]
    assert len(caplog.messages) == 2


def test_sketches_merge_across_runs(spark, tmp_path):
    def run_query(run_name, season, drivers):
        lines = [
            (i, season, "f", "Alpha", "1", "1", driver)
            for i, driver in enumerate(drivers)
        ]
        data_dir = write_tables(tmp_path / run_name, race_lines=lines)
        return collect_sorted_rows(
            queries.approx_track_drivers(spark, data_dir, str(tmp_path))
        )

    assert run_query("first", 1, "ABC") == [(None, 3, 3), ("Alpha", 3, 3)]
    assert run_query("another season", 2, "BCDD") == [(None, 7, 4), ("Alpha", 7, 4)]
    assert run_query("first season again", 1, "B") == [(None, 5, 3), ("Alpha", 5, 3)]


def test_simulated_title_probabilities_approximate_exact_enumeration(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.title_chances(spark, data_dir))
    }
    n_checked = 0
    standings = run_sql(data_dir, CHAMPIONSHIP_PROGRESSION).to_pandas()
    for season, rows in standings.groupby("season_id"):
        n_completed = rows.round_no.max() // 2
        n_remaining = rows.round_no.max() - n_completed
        if not 0 < n_completed <= 6:
            continue
        first_half = rows[rows.round_no <= n_completed]
        points_by_round = first_half.pivot_table(
            "round_points", "round_no", "driver_id", fill_value=0
        )
        scores, exact = points_by_round.to_numpy(), 0
        for sampled_rounds in combinations_with_replacement(
            range(n_completed), n_remaining
        ):
            totals = scores.sum(axis=0) + scores[list(sampled_rounds)].sum(axis=0)
            n_orderings = factorial(n_remaining) / prod(
                map(factorial, Counter(sampled_rounds).values())
            )
            exact += (
                n_orderings
                / n_completed**n_remaining
                * (totals == totals.max())
                / (totals == totals.max()).sum()
            )
        for driver, points, probability in zip(
            points_by_round.columns, scores.sum(axis=0), exact
        ):
            tolerance = 0.05 if probability else 0
            assert estimates[season, driver] == pytest.approx(
                (points, n_remaining, probability), abs=tolerance
            )
            n_checked += 1
    assert n_checked > 200


def test_trials_are_neither_broadcast_nor_shuffled(spark, monkeypatch):
    # Season 1 is decided by the best of three sampled rounds; in season 2, one win each is a tie.
    winners = {1: [7, 9, 7, 7, 7], 2: [7, 9, 9, 9], 3: [9, 7], 4: [7]}
    meetings = [
        (
            season,
            race,
            f"2030-0{race}",
            json.dumps([{"driver_id": driver}, {"driver_id": 16 - driver}]),
        )
        for season, drivers in winners.items()
        for race, driver in enumerate(drivers, 1)
    ]
    schema = "season_id long, race_id long, date string, race_positions string"
    results_df = spark.createDataFrame(meetings, schema)
    probabilities_df = titles.simulate_title_probabilities(results_df)
    exchanges = [
        line
        for line in explain_plan(probabilities_df).splitlines()
        if "Exchange" in line
    ]
    assert exchanges and not [
        line for line in exchanges if "Broadcast" in line or "trial" in line
    ]

    approx_half = pytest.approx(0.5, abs=0.05)
    actual = collect_sorted_rows(probabilities_df)
    tied_rows = [
        (season, driver, 43, 4 - season, approx_half)
        for season in (1, 2)
        for driver in (7, 9)
    ]
    assert actual == [*tied_rows, (3, 7, 18, 1, 0), (3, 9, 25, 1, 1)]
    monkeypatch.setattr(titles, "_SUMS_PER_BLOCK", 27)
    assert (
        collect_sorted_rows(titles.simulate_title_probabilities(results_df)) == actual
    )
