"""Feed build steps that each run independently on a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lapledger.functions.cells import has_text
from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import union_with_label
from lapledger.operators.rankings import get_last_positions, resolve_position_conflicts
from lapledger.plans.archive import Archive
from lapledger.plans.feeds import build, dimensions
from lapledger.plans.feeds.records import Feeds
from lapledger.plans.feeds.sessions import QUALIFYING, RACE, get_session_keys
from lapledger.runtime import new_run_path, run_concurrently
from lapledger.schemas import ARCHIVE_TABLES, TableSpec
from lapledger.sinks.parquet import ParquetTable
from lapledger.sources.downloads import read_downloads
from lapledger.sources.responses import parse_response_elements, find_skipped_responses
from lapledger.sources.tables import filter_by_parameters, read_input


def driver_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements of each drivers response, with their position in the response."""
    return parse_response_elements(read_downloads(spark, data_dir), "drivers").drop(
        "is_record"
    )


def passed_over_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed and malformed responses that a build skips."""
    skipped = find_skipped_responses(read_downloads(spark, data_dir))
    return skipped.select("file_id", "season_id", "kind", "request_key", "reason")


def driver_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the drivers feed onto the dimension's columns, keeping duplicates."""
    return dimensions.select_driver_records(read_input(spark, data_dir, "feed_drivers"))


def records_with_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver records that have a team name, from which constructors are derived."""
    return driver_records(spark, data_dir).filter(has_text("team_name"))


def first_team_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's distinct teams, with the record in which each first appears."""
    return dimensions.get_distinct_team_names(
        read_input(spark, data_dir, "feed_drivers")
    )


def requested_meetings(
    spark: SparkSession,
    data_dir: str,
    year: int | None = 2023,
    country: str | None = None,
) -> DataFrame:
    """Filter meeting records by request parameters. Parameters set to None are ignored."""
    return filter_by_parameters(
        read_input(spark, data_dir, "feed_meetings"), year=year, country_name=country
    )


def numbered_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meeting records with their sequence number within the season."""
    return dimensions.with_meeting_number(read_input(spark, data_dir, "feed_meetings"))


def track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that a build would store, one per meeting record."""
    return dimensions.tracks(numbered_meetings(spark, data_dir))


def session_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each distinct session name matches a qualifying or a race session."""
    names = (
        read_input(spark, data_dir, "feed_sessions").select("session_name").distinct()
    )
    name = col("session_name")
    return names.withColumns(
        {"is_qualifying": name.contains(QUALIFYING), "is_race": name.contains(RACE)}
    )


def used_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying and race sessions that a build selects for each meeting."""
    return get_session_keys(read_input(spark, data_dir, "feed_sessions"))


def meeting_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position updates used for each meeting's qualifying and race rankings."""
    feeds = Feeds.read(spark, data_dir)
    sessions = build.meeting_sessions(feeds.meetings, get_session_keys(feeds.sessions))
    return join_lookup(feeds.positions, sessions, ["session_key"]).select(
        "season_id",
        "meeting_key",
        "wanted",
        "session_key",
        "seq",
        "driver_number",
        "position",
    )


def position_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's occupied positions and the number of cars reported in each."""
    return resolve_position_conflicts(
        get_last_positions(read_input(spark, data_dir, "feed_positions"))
    )


def entries_with_constructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meeting's ranked entries, with the constructor id of the driver's team."""
    return build.ranked_entries(Feeds.read(spark, data_dir)).select(
        "season_id", "meeting_key", "wanted", "position", "driver_id", "constructor_id"
    )


def meeting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meeting records that a build would store."""
    return build.build(Feeds.read(spark, data_dir)).race_results.drop("fault")


def new_archive_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the archive's four typed tables if missing, load them, and count rows per season.

    Rerunning on the same `output_dir` keeps the tables and inserts only rows with new keys.
    """
    archive = Archive.read(spark, data_dir)
    root = output_dir or new_run_path(spark, "archive")

    def load_table(spec: TableSpec) -> tuple[str, DataFrame]:
        table = ParquetTable(spark, root, spec)
        table.create()
        table.insert_new(archive.table(spec.name))
        return spec.name, table.read().select("season_id")

    tables = dict(
        run_concurrently(spark, *[partial(load_table, spec) for spec in ARCHIVE_TABLES])
    )
    by_season = union_with_label("table_name", tables).groupBy(
        "table_name", "season_id"
    )
    return by_season.agg(count("*").alias("stored_rows"))
