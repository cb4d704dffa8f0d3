"""Podiums, points and best finishes across all archived seasons.

Entries are pre-aggregated by season and id before joining the names, so the joins process one row
per driver and season instead of one per race.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from lapledger.functions.scoring import PODIUM_PLACES, POINTS_SCALE, points
from lapledger.plans.archive import Archive

_NAME_COLUMNS = ("driver_name", "constructor_name")


def _build_leaderboard(
    archive: Archive, entries: DataFrame, score: Column, metric: str
) -> DataFrame:
    per_season = entries.groupBy("season_id", "driver_id", "constructor_id").agg(
        F.sum(score).alias(metric)
    )
    totals = (
        archive.with_names(per_season)
        .groupBy(*_NAME_COLUMNS)
        .agg(F.sum(metric).alias(metric))
    )
    return totals.orderBy(desc(metric), *_NAME_COLUMNS)


def count_podiums(archive: Archive, places: int = PODIUM_PLACES) -> DataFrame:
    """Count finishes in the top `places` positions per driver and team, in descending order."""
    entries = archive.race_entries().filter(col("position") <= places)
    return _build_leaderboard(archive, entries, lit(1), "podium_count")


def compute_driver_points(
    archive: Archive, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Sum points per (driver, team) pair, in descending order, including zero totals."""
    return _build_leaderboard(
        archive, archive.race_entries(), points("position", scale), "total_points"
    )


def compute_constructor_points(
    archive: Archive, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Sum points per team, in descending order, including entries with an unknown driver."""
    per_season = (
        archive.race_entries()
        .groupBy("season_id", "constructor_id")
        .agg(F.sum(points("position", scale)).alias("points"))
    )
    return (
        archive.with_constructor(per_season)
        .groupBy("constructor_name")
        .agg(F.sum("points").alias("total_points"))
        .orderBy(desc("total_points"), "constructor_name")
    )


def compute_best_finishes(archive: Archive) -> DataFrame:
    """Return the best position per driver and team, with each finish's track from best to worst.

    Identical finishes are shuffled as one row with a count and expanded only in the output array.
    """
    track_archive = archive.with_meetings(archive.meetings_with_track())
    entries = archive.with_names(track_archive.race_entries())
    finish_counts = entries.groupBy(*_NAME_COLUMNS, "position", "track_name").agg(
        count("*").cast("int").alias("times")
    )
    finishes = sort_array(collect_list(struct("position", "track_name", "times")))
    tracks = transform(
        finishes, lambda finish: array_repeat(finish.track_name, finish.times)
    )
    return (
        finish_counts.groupBy(*_NAME_COLUMNS)
        .agg(F.min("position").alias("best_finish"), flatten(tracks).alias("tracks"))
        .orderBy("best_finish", *_NAME_COLUMNS)
    )
