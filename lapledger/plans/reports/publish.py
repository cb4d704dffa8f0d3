"""Build all reports and write them concurrently as Parquet."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lapledger.functions.scoring import PODIUM_PLACES, POINTS_SCALE
from lapledger.operators.keyed import union_with_label
from lapledger.plans.archive import Archive
from lapledger.plans.reports import duels, gains, listings, standings
from lapledger.runtime import run_concurrently
from lapledger.sinks.parquet import replace_folder


def build_all_reports(
    archive: Archive,
    listing_archive: Archive | None = None,
    track: str = gains.DEFAULT_TRACK,
    top_count: int = gains.TOP_COUNT,
    podium_places: int = PODIUM_PLACES,
    scale: Sequence[int] = POINTS_SCALE,
) -> dict[str, DataFrame]:
    """Return all eleven reports, keyed by name.

    `listing_archive` overrides the source of the constructor and track listings.
    """
    archive, listing_archive = archive.decoded(), listing_archive or archive
    return {
        "list_constructors": listing_archive.constructors,
        "driver_roster": listings.build_roster(archive),
        "list_tracks": listings.sort_tracks_by_country(listing_archive.tracks),
        "race_calendar": listings.build_calendar(archive),
        "track_position_changes": gains.get_position_changes_at_track(archive, track),
        "top_gainers": gains.get_largest_gains(archive, top_count),
        "podium_counts": standings.count_podiums(archive, podium_places),
        "driver_standings": standings.compute_driver_points(archive, scale),
        "constructor_standings": standings.compute_constructor_points(archive, scale),
        "best_finish": standings.compute_best_finishes(archive),
        "teammate_duels": duels.count_qualifying_duels(archive),
    }


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write each report as Parquet to `<output_dir>/<name>`, overwriting any previous output.

    Returns one row per `report` with the `row_count` read back from its directory.
    """

    def write_and_count(name: str) -> DataFrame:
        replace_folder(reports[name], output_dir, name)
        written = spark.read.schema(reports[name].schema).parquet(
            f"{output_dir}/{name}"
        )
        return written.agg(count("*").alias("row_count"))

    row_counts = run_concurrently(
        spark, *[partial(write_and_count, name) for name in reports]
    )
    return union_with_label("report", dict(zip(reports, row_counts)))
