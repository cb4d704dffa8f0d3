"""Report steps that each run independently on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    sort_array,
    struct,
    when,
)

from lapledger.functions.ranked_lists import decode_list, encode_list
from lapledger.functions.scoring import PODIUM_PLACES, places_gained, points
from lapledger.operators.rankings import match_quali_and_race_entries
from lapledger.plans.archive import Archive
from lapledger.plans.reports.duels import build_teammate_pairs
from lapledger.plans.reports.gains import (
    DEFAULT_TRACK,
    TOP_COUNT,
    get_position_changes_at_track,
)

_MEETING_KEY = ("season_id", "race_id")
_ENTRY_COLUMNS = (*_MEETING_KEY, "position", "driver_id", "constructor_id")


def decoded_list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race list's length and non-null entry count, or nulls if it cannot be parsed."""
    meetings = Archive.read(spark, data_dir).race_results
    return meetings.withColumn("list", decode_list("race_positions")).select(
        *_MEETING_KEY,
        array_size("list").alias("slots"),
        array_size(array_compact("list")).alias("entries"),
    )


def listed_driver_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver IDs in each race list, whether stored as numbers or quoted strings."""
    meetings = Archive.read(spark, data_dir).race_results
    return meetings.select(
        *_MEETING_KEY, decode_list("race_positions").driver_id.alias("driver_ids")
    )


def normalize_race_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encode each race list in the build's format, without quoted IDs or invalid elements."""
    normalized = encode_list(decode_list("race_positions"))
    meetings = Archive.read(spark, data_dir).race_results
    return meetings.select(*_MEETING_KEY, normalized.alias("race_positions"))


def race_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of every race list with their positions."""
    return Archive.read(spark, data_dir).race_entries().select(*_ENTRY_COLUMNS)


def get_podium_entries(
    spark: SparkSession, data_dir: str, places: int = PODIUM_PLACES
) -> DataFrame:
    """Return the race entries that finished on the podium."""
    return race_entries(spark, data_dir).filter(col("position") <= places)


def get_named_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race entries with driver and constructor names, dropping those missing either."""
    named_entries = Archive.read(spark, data_dir).with_names(
        race_entries(spark, data_dir)
    )
    return named_entries.select(
        *_MEETING_KEY, "position", "driver_name", "constructor_name"
    )


def get_scored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every race entry with its points."""
    return race_entries(spark, data_dir).withColumn("points", points("position"))


def get_points_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finish count and points value of each observed position (0 if non-scoring)."""
    finish_counts = (
        race_entries(spark, data_dir)
        .groupBy("position")
        .agg(F.count("*").alias("finishes"))
    )
    return finish_counts.withColumn("points", points("position"))


def sum_points_by_scoring_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total points awarded for each scoring position."""
    scoring_positions = get_points_by_position(spark, data_dir).filter(
        col("points") > 0
    )
    return scoring_positions.select(
        "position", "points", (col("points") * col("finishes")).alias("paid")
    )


def get_meeting_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meeting joined to its track."""
    meetings = Archive.read(spark, data_dir).meetings_with_track()
    return meetings.select(*_MEETING_KEY, "track_id", "track_name", "country_name")


def get_meetings_at_track(
    spark: SparkSession, data_dir: str, track: str = DEFAULT_TRACK
) -> DataFrame:
    """Return the meetings whose track name exactly matches `track`."""
    meetings = Archive.read(spark, data_dir).meetings_at(track)
    return meetings.select(*_MEETING_KEY, "track_id", "track_name", "country_name")


def list_meetings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meetings sorted by country and track, with null countries last."""
    sort_keys = asc_nulls_last("country_name"), "track_name", *_MEETING_KEY
    return get_meeting_tracks(spark, data_dir).orderBy(*sort_keys)


def get_position_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying and race positions for drivers who appear in both lists of a meeting."""
    pairs = match_quali_and_race_entries(Archive.read(spark, data_dir).race_results)
    return pairs.select(*_MEETING_KEY, "driver_id", "quali_position", "race_position")


def compute_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positions gained by each driver in each meeting."""
    positions_gained = places_gained().alias("positions_gained")
    return get_position_pairs(spark, data_dir).select(
        *_MEETING_KEY, "driver_id", positions_gained
    )


def compare_qualifying_to_race(
    spark: SparkSession,
    data_dir: str,
    track: str = DEFAULT_TRACK,
    year: int | None = None,
) -> DataFrame:
    """Return names with qualifying and race positions at one track, optionally for one year."""
    return get_position_changes_at_track(
        Archive.read(spark, data_dir).for_year(year), track
    ).drop(*_MEETING_KEY)


def get_teammate_qualifying_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teammate pairs in each qualifying list with both positions."""
    return build_teammate_pairs(Archive.read(spark, data_dir))


def get_head_to_head_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver who qualified ahead for each teammate pair and meeting."""
    driver1_if_ahead = when(col("position1") < col("position2"), col("driver1"))
    winner = driver1_if_ahead.otherwise(col("driver2")).alias("ahead")
    return get_teammate_qualifying_pairs(spark, data_dir).select(
        *_MEETING_KEY, "driver1", "driver2", winner
    )


def _aggregate_by_car_season(
    spark: SparkSession, data_dir: str, agg_expr: Column
) -> DataFrame:
    return race_entries(spark, data_dir).groupBy("season_id", "driver_id").agg(agg_expr)


def count_season_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finishes per car number and season."""
    return _aggregate_by_car_season(spark, data_dir, F.count("*").alias("finishes"))


def count_season_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wins per car number and season, including cars with zero wins."""
    return _aggregate_by_car_season(
        spark, data_dir, count_if(col("position") == 1).alias("wins")
    )


def get_season_best_finishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best finish per car number and season."""
    return _aggregate_by_car_season(
        spark, data_dir, F.min("position").alias("best_finish")
    )


def list_races_by_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return race IDs per car number and season, sorted from best to worst finish."""
    race_ids = sort_array(collect_list(struct("position", "race_id"))).race_id
    return _aggregate_by_car_season(spark, data_dir, race_ids.alias("race_ids"))


def sum_season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum points per car number and season."""
    return _aggregate_by_car_season(
        spark, data_dir, F.sum(points("position")).alias("points")
    )


def list_seasons_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every car's season totals, sorted by points descending."""
    sort_keys = desc("points"), "season_id", asc_nulls_last("driver_id")
    return sum_season_points(spark, data_dir).orderBy(*sort_keys)


def get_top_seasons(
    spark: SparkSession, data_dir: str, count: int = TOP_COUNT
) -> DataFrame:
    """Return the `count` highest season points totals across all cars."""
    return list_seasons_by_points(spark, data_dir).limit(count)
