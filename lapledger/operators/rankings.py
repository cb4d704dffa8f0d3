"""Derive final positions from position updates, and explode ranked lists into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    array_size,
    col,
    count,
    explode_outer,
    get,
    inline,
    max_by,
    posexplode,
    transform,
    when,
)

from lapledger.functions.ranked_lists import decode_list


def get_last_positions(
    updates: DataFrame, session_keys: Sequence[str] = ("session_key",)
) -> DataFrame:
    """Return each driver's last `position` and earliest `seq` (`first_seq`) per session.

    Updates are ordered by response order (`seq`), not by timestamp. Map-side aggregation reduces a
    session of any length to one row per driver before the shuffle. Also supports streaming input.
    """
    return (
        updates.filter(col("driver_number").isNotNull())
        .groupBy(*session_keys, "driver_number")
        .agg(
            max_by("position", "seq").alias("position"), F.min("seq").alias("first_seq")
        )
    )


def resolve_position_conflicts(
    last_positions: DataFrame, session_keys: Sequence[str] = ("session_key",)
) -> DataFrame:
    """Select one driver per session and position, with the number of candidates as `claims`.

    Positions that are null or below 1 are ignored. On conflict, the driver with the highest
    `first_seq` is kept. The input has only one row per driver and session, so it is partitioned by
    session alone, which lets the downstream join or aggregation reuse the shuffle.
    """
    return (
        last_positions.filter(col("position") >= 1)
        .repartition(*session_keys)
        .groupBy(*session_keys, "position")
        .agg(
            max_by("driver_number", "first_seq").alias("driver_number"),
            count("*").alias("claims"),
        )
    )


def ranked_list(meetings: DataFrame, list_column: str) -> Column:
    """Return a list column as an array, decoding it if it is still a string."""
    is_encoded = dict(meetings.dtypes)[list_column] == "string"
    return decode_list(list_column) if is_encoded else col(list_column)


def list_entries(meetings: DataFrame, list_column: str) -> DataFrame:
    """Explode an encoded, decoded or sparse list into `position`, `driver_id` and `constructor_id`.

    Null entries occupy a position but produce no row. A malformed list produces no rows.
    """
    other_columns = [column for column in meetings.columns if column != list_column]
    if _is_sparse(meetings, list_column):
        return meetings.select(*other_columns, inline(list_column))
    elements = posexplode(ranked_list(meetings, list_column))
    return (
        meetings.select("*", elements.alias("index", "entry"))
        .filter(col("entry").isNotNull())
        .select(
            *other_columns, (col("index") + 1).cast("long").alias("position"), "entry.*"
        )
    )


def match_quali_and_race_entries(meetings: DataFrame) -> DataFrame:
    """Return one row per pair of qualifying and race entries for the same driver and meeting.

    Both lists are in the same row, so drivers are matched with an array lookup, which avoids a
    shuffle. `constructor_id` comes from the qualifying entry.
    """
    finishers = col("finishers")
    driver_id = col("driver_id")
    non_null_ids = array_compact(finishers)
    decoded = meetings.withColumn(
        "finishers", ranked_list(meetings, "race_positions").driver_id
    )
    has_duplicates = array_size(array_distinct(non_null_ids)) < array_size(non_null_ids)
    all_matches = transform(
        finishers, lambda finisher, index: when(finisher == driver_id, index + 1)
    )
    first_match = array(array_position(finishers, driver_id))
    pairs = (
        list_entries(
            decoded.withColumn("has_repeats", has_duplicates), "quali_positions"
        )
        .withColumn(
            "places", when(col("has_repeats"), all_matches).otherwise(first_match)
        )
        .withColumn("race_position", explode_outer("places"))
        .filter(col("race_position") > 0)
        .withColumnRenamed("position", "quali_position")
    )
    if _is_sparse(meetings, "race_positions"):
        entry = get("race_positions", col("race_position").cast("int") - 1)
        pairs = pairs.withColumn("race_position", entry["position"])
    return pairs.drop("race_positions", "finishers", "has_repeats", "places")


def _is_sparse(meetings: DataFrame, list_column: str) -> bool:
    return dict(meetings.dtypes)[list_column].startswith("array<struct<position:")
