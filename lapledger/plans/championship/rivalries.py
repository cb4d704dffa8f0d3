"""Head-to-head race records between drivers.

Drivers are paired only within a single race. Field size does not grow with data volume, so the
pair count is linear in the number of entries. Pairs are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    posexplode,
    sort_array,
    struct,
    when,
)

from lapledger.plans.archive import Archive, race_bucket


def collect_race_fields(archive: Archive) -> DataFrame:
    """Return one row per race, with its `year` and its known drivers as `cars` in finishing order."""
    return (
        archive.with_driver(archive.race_entries())
        .withColumn("block", race_bucket())
        .repartition("season_id", "block")
        .groupBy("season_id", "block", "race_id", "year")
        .agg(sort_array(collect_list(struct("position", "driver_name"))).alias("cars"))
        .select("season_id", "race_id", "year", "cars")
    )


def build_head_to_head_pairs(race_fields: DataFrame) -> DataFrame:
    """Return `winner`, `loser`, `margin` and `year` per pair of differently named drivers in a race."""
    ahead, behind = col("ahead"), col("behind")
    cars_behind = F.slice("cars", col("index") + 2, array_size("cars"))
    return (
        race_fields.select("year", "cars", posexplode("cars").alias("index", "ahead"))
        .withColumn("behind", explode(cars_behind))
        .filter(ahead.driver_name != behind.driver_name)
        .select(
            ahead.driver_name.alias("winner"),
            behind.driver_name.alias("loser"),
            (behind.position - ahead.position).alias("margin"),
            "year",
        )
    )


def records(archive: Archive) -> DataFrame:
    """Aggregate head-to-head results per driver pair, with the two names in code point order."""
    driver1_won = col("winner") < col("loser")
    name_columns = ("winner", "loser")
    pair_keys = least(*name_columns).alias("driver1"), greatest(*name_columns).alias(
        "driver2"
    )
    return (
        build_head_to_head_pairs(collect_race_fields(archive))
        .groupBy(*pair_keys)
        .agg(
            count("*").alias("duels"),
            count_if(driver1_won).alias("driver1_ahead"),
            count_if(~driver1_won).alias("driver2_ahead"),
            avg(when(driver1_won, 1).otherwise(-1) * col("margin")).alias(
                "mean_margin"
            ),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
