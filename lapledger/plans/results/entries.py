"""Entries (one row per driver and meeting) and the statistics derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from lapledger.functions.cells import UNKNOWN, rank
from lapledger.functions.scoring import (
    PODIUM_PLACES,
    POINTS_SCALE,
    places_gained,
    points,
)
from lapledger.plans.seasons.codes import (
    get_first_name_per_code,
    dimension,
    get_code_pairs_by_file,
    join_by_kind,
)
from lapledger.plans.seasons.files import SeasonFiles
from lapledger.runtime import fits_broadcast, stage
from lapledger.schemas import RACE_RESULTS

ENTRY_KEY = ("season_id", "track_code", "driver_code")

ABSENT = "absent"
CLASSIFIED = "classified"
NOT_CLASSIFIED = "not_classified"
DISQUALIFIED = "disqualified"


def build_entries(files: SeasonFiles) -> DataFrame:
    """Combine the first qualifying fact and first race fact for each season, track and driver.

    Facts with an unknown track or driver are excluded so that unrelated rows do not share a key.
    A single aggregation over both tables replaces two aggregations and a full outer join.
    """
    facts = filter_identified_facts(files.facts())
    fact = struct(
        "file_id", "line_id", "year", "constructor_code", "position", "starting_grid"
    )
    is_race = col("fact_table") == RACE_RESULTS.name
    first_facts = facts.groupBy(*ENTRY_KEY).agg(
        F.min(when(~is_race, fact)).alias("qualifying"),
        F.min(when(is_race, fact)).alias("race"),
    )
    race = col("race")
    latest = coalesce("race", "qualifying")
    status = (
        when(race.isNull(), ABSENT)
        .when(rank("race.position").isNotNull(), CLASSIFIED)
        .when(race.position == "NC", NOT_CLASSIFIED)
        .when(race.position == "DQ", DISQUALIFIED)
        .otherwise("other")
    )
    gains = {
        "positions_gained": places_gained(),
        "grid_gain": places_gained("starting_grid"),
    }
    return first_facts.select(
        *ENTRY_KEY,
        latest.year.alias("year"),
        latest.constructor_code.alias("constructor_code"),
        rank("qualifying.position").alias("quali_position"),
        race.starting_grid.alias("starting_grid"),
        rank("race.position").alias("race_position"),
        status.alias("race_status"),
    ).withColumns(gains)


def get_name_lookup(codes: DataFrame, kind: str) -> DataFrame:
    """Return a `<kind>_code` to `<kind>_name` lookup table for joining to facts."""
    names = dimension(get_code_pairs_by_file(codes), kind)
    return names.select(col(f"{kind}_id").alias(f"{kind}_code"), f"{kind}_name")


def compute_season_standings(
    files: SeasonFiles, scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Aggregate finishes, podiums and points per season, driver and team, with their stored names.

    All metrics come from race facts, so qualifying rows are not read.
    """
    race_facts = filter_identified_facts(
        files.coded(files.lines(RACE_RESULTS).accepted)
    )
    fact = struct(
        "file_id", "line_id", "constructor_code", rank("position").alias("position")
    )
    position = col("first.position")
    keys = ["season_id", "driver_code", "constructor_code"]
    totals = (
        race_facts.groupBy(*ENTRY_KEY)
        .agg(F.min(fact).alias("first"))
        .filter(position.isNotNull())
        .groupBy("season_id", "driver_code", "first.constructor_code")
        .agg(
            count("*").alias("finishes"),
            count_if(position <= PODIUM_PLACES).alias("podium_count"),
            F.min(position).alias("best_finish"),
            F.sum(points(position, scale)).alias("total_points"),
        )
    )
    names = get_first_name_per_code(get_code_pairs_by_file(files.codes))
    if not fits_broadcast(names):
        names, totals = stage(names), stage(totals)
    joined = totals
    for kind in ("driver", "constructor"):
        joined = join_by_kind(
            joined, names, kind, {f"{kind}_code": "code"}, "name", asked=totals
        )
        joined = joined.dropna(subset="name").withColumnRenamed("name", f"{kind}_name")
    return joined.select(
        *keys, "driver_name", "constructor_name", *totals.columns[len(keys) :]
    )


def filter_identified_facts(facts: DataFrame) -> DataFrame:
    """Keep facts whose track and driver codes are both known."""
    return facts.filter(
        (col("track_code") != UNKNOWN) & (col("driver_code") != UNKNOWN)
    )


def compute_grid_drops(entries: DataFrame) -> DataFrame:
    """Aggregate drops from qualifying to the grid, and race recoveries, per season and driver."""
    grid_drop = places_gained("starting_grid", "quali_position")
    return (
        entries.filter(grid_drop > 0)
        .groupBy("season_id", "driver_code")
        .agg(
            count("*").alias("drops"),
            F.sum(grid_drop).alias("places_lost"),
            F.max(grid_drop).alias("largest_drop"),
            count_if(col("positions_gained") >= 0).alias("recovered"),
            avg("grid_gain").alias("mean_grid_gain"),
        )
    )


def compute_team_reliability(entries: DataFrame) -> DataFrame:
    """Rank teams within each season by the fraction of race entries that were not classified."""
    status = col("race_status")
    team_key = ["season_id", "constructor_code"]
    per_race = (
        entries.filter((status != ABSENT) & (col("constructor_code") != UNKNOWN))
        .groupBy(*team_key, "track_code")
        .agg(
            count("*").alias("cars"),
            count_if(status == NOT_CLASSIFIED).alias("failed"),
            count_if(status == DISQUALIFIED).alias("excluded"),
        )
    )
    team_stats = per_race.groupBy(*team_key).agg(
        F.sum("cars").alias("entries"),
        F.sum("failed").alias("not_classified"),
        F.sum("excluded").alias("disqualified"),
        (F.sum("failed") / F.sum("cars")).alias("failure_rate"),
        count_if(col("failed") >= 2).alias("double_failures"),
    )
    window = Window.partitionBy("season_id").orderBy("failure_rate")
    return team_stats.withColumn("standing", F.rank().over(window).cast("long"))


def get_team_name_variants(files: SeasonFiles) -> DataFrame:
    """Return each constructor code's name variants and year ranges, flagging the stored name."""
    variants = (
        files.facts()
        .filter((col("constructor_code") != UNKNOWN) & col("team").isNotNull())
        .groupBy("constructor_code", "team")
        .agg(
            count("*").alias("facts"),
            count_distinct("season_id").alias("seasons"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return (
        variants.join(
            get_name_lookup(files.codes, "constructor"), "constructor_code", "left"
        )
        .withColumn("is_stored_name", col("team").eqNullSafe(col("constructor_name")))
        .drop("constructor_name")
    )
