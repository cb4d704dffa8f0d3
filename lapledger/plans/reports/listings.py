"""Driver, track and calendar listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from lapledger.plans.archive import Archive


def build_roster(archive: Archive) -> DataFrame:
    """Return drivers whose team matches a constructor in that season, ordered by team and name."""
    teams = archive.constructors.withColumn("team_name", col("constructor_name"))
    return (
        archive.drivers.join(teams, ["season_id", "team_name"])
        .select(
            "season_id", "driver_id", "driver_name", "team_name", "constructor_name"
        )
        .orderBy("constructor_name", "driver_name", "season_id", "driver_id")
    )


def sort_tracks_by_country(tracks: DataFrame) -> DataFrame:
    """Sort tracks by country and name, with nulls last."""
    return tracks.orderBy(
        asc_nulls_last("country_name"),
        asc_nulls_last("track_name"),
        "season_id",
        "track_id",
    )


def build_calendar(archive: Archive) -> DataFrame:
    """Return meetings joined to their tracks, ordered by date."""
    return (
        archive.meetings_with_track()
        .select("season_id", "race_id", "track_name", "country_name", "date")
        .orderBy("date", "season_id", "race_id")
    )
