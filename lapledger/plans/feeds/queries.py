"""Entry points for running feed jobs against a data directory.

Jobs that persist tables write to `output_dir` and return the data read back from it. By default,
this is a new directory in the shared workspace.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapledger.functions.ranked_lists import LIST_COLUMNS
from lapledger.functions.timing import parse_timestamp
from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import union_with_label
from lapledger.plans.archive import Archive
from lapledger.plans.feeds import dimensions
from lapledger.plans.feeds.records import Feeds
from lapledger.plans.feeds.sessions import select_sessions
from lapledger.runtime import new_run_path, run_concurrently, stage
from lapledger.sources.downloads import read_downloads
from lapledger.sources.responses import count_failed, log_skipped, staged_elements
from lapledger.sources.tables import filter_by_parameters, read_input

DEFAULT_CUTOFF = "2025-11-01T00:00:00Z"


def season_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's drivers with their latest team and its constructor ID."""
    return dimensions.drivers(read_input(spark, data_dir, "feed_drivers"))


def chosen_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meeting's selected qualifying and race sessions alongside exact name matches."""
    return select_sessions(read_input(spark, data_dir, "feed_sessions"))


def filter_meetings(
    spark: SparkSession, data_dir: str, year: int = 2023, track: str = "Monaco"
) -> DataFrame:
    """Union the meetings filtered by year, by year and track, and by track alone."""
    meetings_df = read_input(spark, data_dir, "feed_meetings").select(
        "seq", "season_id", "year", "meeting_key", "circuit_short_name", "date_start"
    )
    results_by_request = {
        1: filter_by_parameters(meetings_df, year=year, circuit_short_name=None),
        2: filter_by_parameters(meetings_df, year=year, circuit_short_name=track),
        3: filter_by_parameters(meetings_df, year=None, circuit_short_name=track),
    }
    return union_with_label("request_no", results_by_request)


def scan_position_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse position responses from downloads or a directory into typed rows numbered in order."""
    downloads = read_downloads(spark, data_dir).filter(col("kind") == "position")
    failed_count, (updates_df, malformed_count) = run_concurrently(
        spark,
        partial(count_failed, downloads),
        partial(staged_elements, downloads, "position"),
    )
    log_skipped(failed_count, malformed_count)
    return updates_df.withColumn("recorded_at", parse_timestamp("date")).select(
        "file_id",
        "element_no",
        "request_key",
        "driver_number",
        "position",
        "recorded_at",
    )


def _split_at_cutoff(feeds: Feeds, cutoff: str) -> tuple[Feeds, DataFrame]:
    """Return a snapshot of the feeds before `cutoff` and the position updates at or after it.

    Updates with a null timestamp stay in the snapshot.
    """
    is_new = (col("recorded_at") >= lit(cutoff).cast("timestamp")).eqNullSafe(True)
    return replace(
        feeds, positions=feeds.positions.filter(~is_new)
    ), feeds.positions.filter(is_new)
