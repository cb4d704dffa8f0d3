"""Elo ratings, updated once a year from the finishing order of every race."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import union_by_name
from lapledger.plans.archive import Archive
from lapledger.runtime import stage
from lapledger.sources.tables import create_empty_df

INITIAL_RATING = 1500.0
K_FACTOR = 16
# Rating difference that corresponds to odds of ten to one.
ELO_SCALE = 400

_RACE_KEY = ("season_id", "race_id")
_RATINGS_SCHEMA = "driver_name string, year int, races bigint, rating double"


def compute_yearly_ratings(archive: Archive) -> DataFrame:
    """Return each driver's year-end `rating` and race count for every year they had opponents.

    All races in a year use the start-of-year ratings, so races are scored in parallel and only
    years are processed sequentially.
    """
    entries = archive.with_driver(archive.race_entries())
    entries = stage(
        entries.select(*_RACE_KEY, "position", "driver_name", "year"), "year"
    )
    years = sorted(row.year for row in entries.select("year").distinct().collect())

    ratings = create_empty_df(entries.sparkSession, _RATINGS_SCHEMA)
    history = [ratings]
    for year in years:
        results = _score_races(entries.filter(col("year") == year), ratings)
        ratings = stage(
            union_by_name([ratings.select("driver_name", "rating"), results])
            .groupBy("driver_name")
            .agg(
                lit(year).alias("year"),
                count("surplus").alias("races"),
                (
                    coalesce(F.max("rating"), lit(INITIAL_RATING))
                    + K_FACTOR * zeroifnull(F.sum("surplus"))
                ).alias("rating"),
            )
        )
        history.append(ratings.filter(col("races") > 0))
    return union_by_name(history)


def _score_races(entries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each entry's mean actual minus expected score as `surplus`; null if no opponents.

    Comparisons run over an array of the race's entries to avoid materializing a row per pair.
    """
    rating = coalesce("rating", lit(INITIAL_RATING)).alias("rating")
    race_fields = (
        join_lookup(
            entries, ratings.select("driver_name", "rating"), ["driver_name"], "left"
        )
        .groupBy(*_RACE_KEY)
        .agg(collect_list(struct("driver_name", "position", rating)).alias("cars"))
    )
    car = col("car")
    opponents = F.filter("cars", lambda other: other.driver_name != car.driver_name)
    score_delta = aggregate(
        "rivals",
        lit(0.0),
        lambda acc, opponent: acc
        + (car.position < opponent.position).cast("double")
        - 1 / (1 + F.pow(10.0, (opponent.rating - car.rating) / ELO_SCALE)),
    )
    return (
        race_fields.withColumn("car", explode("cars"))
        .withColumn("rivals", opponents)
        .select(
            "car.driver_name",
            try_divide(score_delta, array_size("rivals")).alias("surplus"),
        )
    )
