"""Head-to-head qualifying results between teammates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count_if, explode, struct

from lapledger.plans.archive import Archive


def build_teammate_pairs(archive: Archive) -> DataFrame:
    """Return the teammate pairs in each qualifying session, with the lower driver id first.

    Each collected array comes from a single stored list, so its size does not grow with the
    dataset. `constructor_id` is taken from the first entry of the pair.
    """
    entries = archive.with_driver(archive.qualifying_entries(), "team_name")
    entry = struct("driver_id", "driver_name", "constructor_id", "position")
    entries_by_team = (
        entries.filter(col("team_name").isNotNull())
        .groupBy("season_id", "race_id", "team_name")
        .agg(collect_list(entry).alias("cars"))
    )
    first, second = col("first"), col("second")
    return (
        entries_by_team.withColumn("first", explode("cars"))
        .withColumn("second", explode("cars"))
        .filter(first.driver_id < second.driver_id)
        .select(
            "season_id",
            "race_id",
            first.constructor_id.alias("constructor_id"),
            first.driver_name.alias("driver1"),
            second.driver_name.alias("driver2"),
            first.position.alias("position1"),
            second.position.alias("position2"),
        )
    )


def count_qualifying_duels(archive: Archive) -> DataFrame:
    """Count how often each driver in a teammate pair outqualified the other, by team."""
    is_ahead = col("position1") < col("position2")
    return (
        archive.with_constructor(build_teammate_pairs(archive))
        .groupBy(col("constructor_name").alias("team"), "driver1", "driver2")
        .agg(
            count_if(is_ahead).alias("driver1_ahead"),
            count_if(~is_ahead).alias("driver2_ahead"),
        )
        .orderBy("team", "driver1", "driver2")
    )
