"""Constructor, driver and track dimensions. IDs are unique only within a season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapledger.functions.cells import has_text
from lapledger.operators.keyed import last_row_per_key
from lapledger.operators.ordered import row_number, ordered_scan


def get_distinct_team_names(feed_drivers_df: DataFrame) -> DataFrame:
    """Return each season's distinct non-empty team names, with the lowest `seq` as `first_seq`."""
    return (
        feed_drivers_df.filter(has_text("team_name"))
        .groupBy("season_id", "team_name")
        .agg(F.min("seq").alias("first_seq"))
    )


def constructors(feed_drivers_df: DataFrame) -> DataFrame:
    """Build the constructor dimension, numbering each season's teams from 1 by first appearance."""
    season_window = Window.partitionBy("season_id").orderBy("first_seq")
    return get_distinct_team_names(feed_drivers_df).select(
        "season_id",
        F.row_number().over(season_window).cast("long").alias("constructor_id"),
        col("team_name").alias("constructor_name"),
    )


def select_driver_records(feed_drivers_df: DataFrame) -> DataFrame:
    """Rename driver feed columns to match the dimension, without deduplicating."""
    column_mapping = {"driver_number": "driver_id", "full_name": "driver_name"}
    return feed_drivers_df.withColumnsRenamed(column_mapping)


def drivers(feed_drivers_df: DataFrame) -> DataFrame:
    """Return the latest record per season and car number, with its team's `constructor_id`."""
    valid_drivers_df = select_driver_records(feed_drivers_df).filter(
        col("driver_id").isNotNull()
    )
    teams_df = constructors(feed_drivers_df).withColumnRenamed(
        "constructor_name", "team_name"
    )
    return (
        last_row_per_key(valid_drivers_df, ["season_id", "driver_id"], "seq")
        .join(teams_df, ["season_id", "team_name"], "left")
        .select(
            "season_id",
            "driver_id",
            "driver_name",
            "team_name",
            "country_code",
            "constructor_id",
        )
    )


def with_meeting_number(feed_meetings_df: DataFrame) -> DataFrame:
    """Add `meeting_no`, the row number within a season, used as both race ID and track ID."""
    return ordered_scan(
        feed_meetings_df, ["season_id"], ["seq"], meeting_no=row_number()
    )


def tracks(numbered_meetings_df: DataFrame) -> DataFrame:
    """Build one track row per meeting record, so a circuit visited twice has two rows."""
    return numbered_meetings_df.select(
        "season_id",
        col("meeting_no").alias("track_id"),
        col("circuit_short_name").alias("track_name"),
        col("circuit_key").cast("string"),
        "country_name",
        "location",
    )
