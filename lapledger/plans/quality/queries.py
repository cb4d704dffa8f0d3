"""Entry points for running the data quality checks on a data directory."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapledger.operators.keyed import union_by_name
from lapledger.plans.archive import Archive
from lapledger.plans.feeds.records import Feeds
from lapledger.plans.quality import (
    archive_checks,
    feed_checks,
    file_checks,
    identities,
    names,
)
from lapledger.runtime import new_run_path
from lapledger.sinks.parquet import ParquetTable
from lapledger.sources.downloads import read_downloads
from lapledger.sources.tables import read_input

logger = logging.getLogger(__name__)


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, unreadable and empty downloads so they can be retried."""
    return feed_checks.audit_requests(read_downloads(spark, data_dir))


def feed_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched keys and invalid records that the feed build skips."""
    return feed_checks.check_referential_integrity(Feeds.read(spark, data_dir))


def result_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each meeting in the result files for duplicates and missing positions."""
    read = partial(read_input, spark, data_dir)
    return file_checks.check_meeting_integrity(
        read("qualifying_lines"), read("race_lines")
    )


def awarded_points_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the points awarded in the race files against the points scale."""
    return file_checks.reconcile_points(read_input(spark, data_dir, "race_lines"))


def reconcile_feed_with_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each car's final race position in the feed with the race files."""
    read = partial(read_input, spark, data_dir)
    return file_checks.feed_against_files(
        read("race_lines"),
        read("feed_meetings"),
        read("feed_sessions"),
        read("feed_positions"),
    )


def archive_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what reports drop per season: null entries, unknown IDs and meetings with no track."""
    return archive_checks.check_season_integrity(Archive.read(spark, data_dir))


def unnest_ranked_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the stored lists to one row per entry and write unreadable lists to `output_dir`."""
    decoded_lists = archive_checks.decode_stored_lists(
        Archive.read(spark, data_dir).race_results
    )
    output_root = output_dir or new_run_path(spark, "lists")
    quarantine = ParquetTable(spark, output_root, archive_checks.UNREADABLE_LISTS)
    if unreadable_count := quarantine.insert_new(
        archive_checks.unreadable_lists(decoded_lists)
    ):
        logger.warning(
            "%d unreadable list(s), written to %s", unreadable_count, quarantine.path
        )
    return archive_checks.explode_decoded_lists(decoded_lists)


def unmapped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names that the season load maps to UNKNOWN."""
    read = partial(read_input, spark, data_dir)
    return names.find_unmapped_names(
        read("qualifying_lines"), read("race_lines"), read("code_lines")
    )


def suggest_name_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest mapped name and its code for each unmapped name."""
    codes = read_input(spark, data_dir, "code_lines")
    return names.suggest_codes(unmapped_names(spark, data_dir), codes)


def alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names and codes linked in the code files to detect shared codes."""
    return names.build_alias_groups(read_input(spark, data_dir, "code_lines"))


def resolve_driver_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person one ID across all sources, handling misspellings and shared names."""
    read = partial(read_input, spark, data_dir)
    lines = union_by_name([read("qualifying_lines"), read("race_lines")])
    driver_mentions = identities.mentions(
        lines, read("feed_drivers"), read("archive_drivers")
    )
    return identities.resolve_identities(driver_mentions, read("code_lines"))
