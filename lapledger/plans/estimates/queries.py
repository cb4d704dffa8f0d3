"""Entry points for running estimation queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.archive import Archive
from lapledger.plans.estimates import clusters, predictions, sketches, titles
from lapledger.plans.results.queries import meeting_entries
from lapledger.runtime import new_run_path
from lapledger.sinks.versioned import VersionedTable
from lapledger.sources.tables import read_input


def approx_track_drivers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per season and track, then estimate each track's distinct driver count.

    The estimate includes sketches for other seasons already stored under `output_dir`.
    """
    table_path = output_dir or new_run_path(spark, "sketches")
    table = VersionedTable(spark, table_path, sketches.DRIVER_SKETCHES)
    race_lines_df = read_input(spark, data_dir, "race_lines")
    table.commit(table.next_version(), sketches.build_driver_sketches(race_lines_df))
    return sketches.estimate_distinct_drivers(table.read())


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate qualifying lap time quantiles for each track."""
    return sketches.estimate_lap_time_quantiles(
        read_input(spark, data_dir, "qualifying_lines")
    )


def approx_chatty_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cars in the position feed using bounded memory."""
    return sketches.find_heavy_hitter_cars(
        read_input(spark, data_dir, "feed_positions")
    )


def predict_race_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest year's finishing positions from qualifying, the grid and past results."""
    return predictions.race_positions(meeting_entries(spark, data_dir))


def predict_podium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entry's podium probability in the latest year."""
    return predictions.predict_podium_probabilities(meeting_entries(spark, data_dir))


def predict_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entry's risk of not being classified in the latest year."""
    return predictions.predict_retirement_risks(meeting_entries(spark, data_dir))


def forecast_season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year's final points from the halfway mark of each season."""
    return predictions.final_points(Archive.read(spark, data_dir).race_results)


def title_chances(
    spark: SparkSession, data_dir: str, trials: int = titles.TRIALS
) -> DataFrame:
    """Estimate each driver's title probability at the halfway mark of each season."""
    return titles.simulate_title_probabilities(
        Archive.read(spark, data_dir).race_results, trials
    )


def cluster_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tracks by position changes and retirements."""
    return clusters.cluster(
        clusters.compute_track_features(meeting_entries(spark, data_dir))
    )
