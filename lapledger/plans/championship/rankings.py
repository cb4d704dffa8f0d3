"""Final standings: season rankings, alternative points scales and multi-level rollups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    rank,
    sort_array,
    struct,
    when,
)

from lapledger.functions.scoring import PODIUM_PLACES, POINTS_SCALE, points
from lapledger.plans.archive import Archive

# Historical points scale for first to sixth place.
TOP_SIX_SCALE = (10, 6, 4, 3, 2, 1)

_ROLLUP_COLUMNS = ("year", "constructor_name", "driver_name")
_ROLLUP_LEVELS = {
    "driver": ("year", "constructor_name", "driver_name"),
    "team": ("year", "constructor_name"),
    "year": ("year",),
    "career": ("driver_name",),
    "all": (),
}


def _standing_rank(*order_columns: str) -> Column:
    season_window = Window.partitionBy("season_id").orderBy(*map(desc, order_columns))
    return rank().over(season_window).cast("long")


def rank_with_countback(
    archive: Archive, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Rank each season's drivers by points, breaking ties by most wins, second places and so on.

    `record` is an array of (negated position, count) structs, sorted best position first.
    Comparing these arrays lexicographically is equivalent to the countback rule.
    """
    position = col("position")
    finish_count = col("count")
    countback_key = sort_array(collect_list(struct(-position, finish_count)), asc=False)
    season_totals = (
        archive.race_entries()
        .groupBy("season_id", "driver_id", "position")
        .count()
        .groupBy("season_id", "driver_id")
        .agg(
            F.sum(finish_count * points(position, scale)).alias("total_points"),
            F.sum(when(position == 1, finish_count).otherwise(0)).alias("wins"),
            countback_key.alias("record"),
        )
    )
    return archive.with_driver(season_totals).select(
        "season_id",
        "driver_id",
        "driver_name",
        "total_points",
        "wins",
        _standing_rank("total_points", "record").alias("standing"),
    )


def compare_points_scales(
    archive: Archive,
    other_scale: Sequence[int] = TOP_SIX_SCALE,
    scale: Sequence[int] = POINTS_SCALE,
) -> DataFrame:
    """Compute season standings under both scales and the places gained under `other_scale`."""
    season_totals = (
        archive.race_entries()
        .groupBy("season_id", "driver_id")
        .agg(
            F.sum(points("position", scale)).alias("total_points"),
            F.sum(points("position", other_scale)).alias("other_points"),
        )
    )
    return (
        archive.with_driver(season_totals)
        .drop("driver_name")
        .withColumns(
            {
                "standing": _standing_rank("total_points"),
                "other_standing": _standing_rank("other_points"),
            }
        )
        .withColumn("places_moved", col("standing") - col("other_standing"))
    )


def rollup(archive: Archive, scale: Sequence[int] = POINTS_SCALE) -> DataFrame:
    """Aggregate entries, wins, podiums and points by driver, team, year and career, and overall.

    Entries are pre-aggregated by season so that the grouping sets expand fewer rows.
    """
    metrics = {
        "entries": count("*"),
        "wins": count_if(col("position") == 1),
        "podium_count": count_if(col("position") <= PODIUM_PLACES),
        "total_points": F.sum(points("position", scale)),
    }
    season_totals = (
        archive.race_entries()
        .groupBy("season_id", "year", "driver_id", "constructor_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    levels = {
        _grouping_id(group_columns): name
        for name, group_columns in _ROLLUP_LEVELS.items()
    }
    level = coalesce(
        *[when(grouping_id() == mask, name) for mask, name in levels.items()]
    )
    totals = (
        archive.with_names(season_totals)
        .groupingSets(list(_ROLLUP_LEVELS.values()), *_ROLLUP_COLUMNS)
        .agg(
            level.alias("level"),
            count_distinct("driver_name").alias("drivers"),
            *[F.sum(name).alias(name) for name in metrics],
        )
    )
    return totals.select(
        "level",
        *_ROLLUP_COLUMNS,
        "entries",
        "drivers",
        "wins",
        "podium_count",
        "total_points",
    )


def _grouping_id(group_columns: Sequence[str]) -> int:
    return int(
        "".join("0" if column in group_columns else "1" for column in _ROLLUP_COLUMNS),
        2,
    )
