"""Entry points that run the season file analyses on a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lapledger.plans.archive import Archive
from lapledger.plans.feeds.records import Feeds
from lapledger.plans.results import entries, history, laps
from lapledger.plans.results.bridge import DROPPED_ENTRIES, bridge
from lapledger.plans.seasons.files import SeasonFiles
from lapledger.runtime import new_run_path, run_concurrently
from lapledger.sinks.parquet import ParquetTable
from lapledger.sources.downloads import read_downloads
from lapledger.sources.tables import read_input

logger = logging.getLogger(__name__)


def meeting_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying, grid and race positions and places gained, per driver and meeting."""
    return entries.build_entries(SeasonFiles.read(spark, data_dir))


def standings_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's driver standings directly from the season files."""
    return entries.compute_season_standings(SeasonFiles.read(spark, data_dir))


def archive_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert season files to the reports' input format: meeting records with two ranked lists.

    Lines whose position fits neither list are written to `output_dir` with a rejection reason.
    """
    archive, dropped = bridge(SeasonFiles.read(spark, data_dir))
    report = ParquetTable(
        spark, output_dir or new_run_path(spark, "bridge"), DROPPED_ENTRIES
    )
    if count := report.insert_new(dropped):
        logger.warning("%d line(s) are in no list; see %s", count, report.path)
    return archive.race_results


def grid_drop_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drivers who started behind their qualifying position and the places they recovered."""
    return entries.compute_grid_drops(meeting_entries(spark, data_dir))


def team_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by how often their cars were not classified."""
    return entries.compute_team_reliability(meeting_entries(spark, data_dir))


def constructor_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name variants of each team code and when they were used."""
    return entries.get_team_name_variants(SeasonFiles.read(spark, data_dir))


def qualifying_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying lap times in milliseconds, with the gap to the meeting's best lap."""
    return laps.compute_qualifying_gaps(read_input(spark, data_dir, "qualifying_lines"))


def race_finish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, laps down, gap and total time for each race line."""
    return laps.parse_finish_times(read_input(spark, data_dir, "race_lines"))


def teammate_pace_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median qualifying gap between teammates in each season."""
    return laps.compute_teammate_gaps(read_input(spark, data_dir, "qualifying_lines"))


def track_lap_records(
    spark: SparkSession, data_dir: str, places: int = laps.RECORD_PLACES
) -> DataFrame:
    """Return the drivers with the fastest race laps at each track."""
    return laps.find_lap_records(read_input(spark, data_dir, "race_lines"), places)
