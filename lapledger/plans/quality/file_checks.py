"""Result file checks: meeting integrity and reconciliation with the points scale and the feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    min_by,
    when,
    zeroifnull,
)

from lapledger.functions.cells import parse_unsigned_int, rank
from lapledger.functions.scoring import POINTS_SCALE, points
from lapledger.operators.keyed import first_row_per_key, union_with_label
from lapledger.operators.rankings import get_last_positions
from lapledger.plans.feeds.sessions import RACE, get_session_keys


def check_meeting_integrity(
    qualifying_lines: DataFrame, race_lines: DataFrame
) -> DataFrame:
    """Count position gaps and duplicate drivers, car numbers and positions per file and meeting."""
    lines = union_with_label(
        "source", {"qualifying": qualifying_lines, "race": race_lines}
    )

    def count_duplicates(column: str) -> Column:
        return count(column) - count_distinct(column)

    meeting_counts = (
        lines.dropna(subset="track")
        .withColumn("place", rank("position"))
        .groupBy("source", "season_id", "track")
        .agg(
            count("*").alias("line_count"),
            count_duplicates("driver").alias("repeated_drivers"),
            count_duplicates("car_no").alias("repeated_numbers"),
            (count("*") - count("place")).alias("unranked"),
            count_duplicates("place").alias("repeated_positions"),
            (zeroifnull(F.max("place")) - count_distinct("place")).alias(
                "missing_positions"
            ),
        )
    )
    error_cols = (
        "repeated_drivers",
        "repeated_numbers",
        "repeated_positions",
        "missing_positions",
    )
    return meeting_counts.withColumn("is_clean", greatest(*error_cols) == 0)


def reconcile_points(
    race_lines: DataFrame, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Compare awarded points, which include bonuses, with the scale per season and driver."""
    scored = race_lines.dropna(subset=["track", "driver"]).select(
        "season_id",
        "track",
        "driver",
        "line_id",
        points(parse_unsigned_int("position"), scale).alias("score"),
        parse_unsigned_int("points").alias("awarded"),
    )
    awarded = col("awarded")
    return (
        first_row_per_key(scored, ["season_id", "track", "driver"], "line_id")
        .groupBy("season_id", "driver")
        .agg(
            count("*").alias("races"),
            F.sum("score").alias("scale_points"),
            zeroifnull(F.sum(awarded)).alias("awarded_points"),
            count_if(awarded.isNull()).alias("unreadable"),
            count_if(awarded != col("score")).alias("differing"),
        )
        .withColumn("difference", col("awarded_points") - col("scale_points"))
    )


def feed_against_files(
    race_lines: DataFrame, meetings: DataFrame, sessions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compare each car's final race position in the feed and the files, for seasons in both."""
    car_key = ["season_id", "track", "car"]
    first_meetings = (
        meetings.dropna(subset="circuit_short_name")
        .groupBy("season_id", col("circuit_short_name").alias("track"))
        .agg(min_by("meeting_key", "seq").alias("meeting_key"))
        .join(race_lines.select("season_id").distinct(), "season_id")
    )
    races = first_meetings.join(get_session_keys(sessions, [RACE]), "meeting_key")
    feed_positions = (
        get_last_positions(updates)
        .join(races, "session_key")
        .withColumnsRenamed({"driver_number": "car", "position": "feed_position"})
    )
    file_positions = (
        race_lines.withColumn("car", parse_unsigned_int("car_no").cast("long"))
        .dropna(subset=car_key)
        .groupBy(*car_key)
        .agg(
            min_by("position", "line_id").alias("file_position"),
            F.min("line_id").alias("line_id"),
        )
        .join(meetings.select("season_id").distinct(), "season_id")
    )
    official_position = parse_unsigned_int("file_position")
    match_status = (
        when(col("line_id").isNull(), "feed_only")
        .when(col("session_key").isNull(), "file_only")
        .when(official_position.isNull(), "unranked")
        .when(official_position == col("feed_position"), "same")
        .otherwise("different")
    )
    return feed_positions.join(file_positions, car_key, "full").select(
        *car_key, "feed_position", "file_position", match_status.alias("verdict")
    )
