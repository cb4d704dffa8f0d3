"""Query entry points for the standard reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.functions.scoring import PODIUM_PLACES, POINTS_SCALE
from lapledger.plans.archive import Archive
from lapledger.plans.feeds import dimensions
from lapledger.plans.reports import duels, gains, listings, standings
from lapledger.plans.reports.publish import build_all_reports, write_reports
from lapledger.runtime import new_run_path
from lapledger.sources.tables import read_input


def list_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season's constructors from the feeds, numbered by first appearance."""
    return dimensions.constructors(read_input(spark, data_dir, "feed_drivers"))


def driver_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived drivers with their teams."""
    return listings.build_roster(Archive.read(spark, data_dir))


def list_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season's tracks from the feeds, ordered by country and name."""
    meetings = dimensions.with_meeting_number(
        read_input(spark, data_dir, "feed_meetings")
    )
    return listings.sort_tracks_by_country(dimensions.tracks(meetings))


def race_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived meetings with their tracks, ordered by date."""
    return listings.build_calendar(Archive.read(spark, data_dir))


def track_position_changes(
    spark: SparkSession, data_dir: str, track: str = gains.DEFAULT_TRACK
) -> DataFrame:
    """Compare qualifying and race positions at one track."""
    return gains.get_position_changes_at_track(Archive.read(spark, data_dir), track)


def top_gainers(
    spark: SparkSession, data_dir: str, count: int = gains.TOP_COUNT
) -> DataFrame:
    """Return the largest position gains from qualifying to the race."""
    return gains.get_largest_gains(Archive.read(spark, data_dir), count)


def podium_counts(
    spark: SparkSession, data_dir: str, places: int = PODIUM_PLACES
) -> DataFrame:
    """Podium finishes per driver and team."""
    return standings.count_podiums(Archive.read(spark, data_dir), places)


def driver_standings(
    spark: SparkSession, data_dir: str, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Championship points per driver and team."""
    return standings.compute_driver_points(Archive.read(spark, data_dir), scale)


def constructor_standings(
    spark: SparkSession, data_dir: str, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Compute championship points per team."""
    return standings.compute_constructor_points(Archive.read(spark, data_dir), scale)


def best_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best finish per driver and team, with all their tracks ordered by position."""
    return standings.compute_best_finishes(Archive.read(spark, data_dir))


def teammate_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each driver in a teammate pair outqualified the other."""
    return duels.count_qualifying_duels(Archive.read(spark, data_dir))


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    track: str = gains.DEFAULT_TRACK,
    top_count: int = gains.TOP_COUNT,
    podium_places: int = PODIUM_PLACES,
    scale: Sequence[int] = POINTS_SCALE,
) -> DataFrame:
    """Write each of the eleven reports to its own directory and return the row counts."""
    listing_archive = Archive.of(
        constructors=list_constructors(spark, data_dir),
        tracks=list_tracks(spark, data_dir),
    )
    archive = Archive.read(spark, data_dir)
    reports = build_all_reports(
        archive, listing_archive, track, top_count, podium_places, scale
    )
    return write_reports(spark, reports, output_dir or new_run_path(spark, "reports"))
