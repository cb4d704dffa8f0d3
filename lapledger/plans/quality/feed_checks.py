"""Download audit and referential integrity checks for the four feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    when,
    zeroifnull,
)

from lapledger.functions import csv_text
from lapledger.functions.json_arrays import array_length
from lapledger.operators.keyed import union_with_label
from lapledger.plans.feeds.records import Feeds
from lapledger.plans.timeline.updates import CAR, is_bad_position
from lapledger.runtime import stage
from lapledger.sources.downloads import FEED_KINDS, REQUEST_KEY_COLUMNS, is_successful


def audit_requests(downloads: DataFrame) -> DataFrame:
    """Count attempts per request and classify its download as missing, unreadable, empty or ok.

    Each body is reduced to a record count before aggregation to avoid shuffling the text.
    """
    csv_count = greatest(array_size(csv_text.records("body")) - 1, lit(0))
    record_count = when(col("kind").isin(*FEED_KINDS), array_length("body")).otherwise(
        csv_count
    )
    attempts = downloads.select(
        *REQUEST_KEY_COLUMNS,
        "file_id",
        when(is_successful(), col("file_id")).alias("usable_id"),
        when(is_successful(), record_count).cast("long").alias("records"),
    )
    latest_record_count = max_by("records", "usable_id")
    outcome = (
        when(count("usable_id") == 0, "missing")
        .when(latest_record_count.isNull(), "unreadable")
        .when(latest_record_count == 0, "empty")
        .otherwise("ok")
    )
    requests = attempts.groupBy(*REQUEST_KEY_COLUMNS).agg(
        count("*").alias("attempts"),
        count_if(col("usable_id").isNull()).alias("failures"),
        F.max("usable_id").alias("used_file_id"),
        outcome.alias("outcome"),
        latest_record_count.alias("records"),
        F.max("file_id").alias("last_file_id"),
    )
    return requests.select("last_file_id", *requests.columns[:-1])


def check_referential_integrity(feeds: Feeds) -> DataFrame:
    """Run six integrity checks and return the `checked` and `failed` row counts for each.

    The position log is scanned once and aggregated to row counts per car and session.
    """
    car_counts = stage(
        feeds.positions.groupBy(*CAR).agg(
            count("*").alias("count"), count_if(is_bad_position()).alias("bad")
        )
    )
    meetings = feeds.meetings.withColumn("count", lit(1))
    sessions = feeds.sessions.withColumn("count", lit(1))
    checks = {
        "meeting_without_sessions": _count_unmatched(meetings, sessions, "meeting_key"),
        "session_without_meeting": _count_unmatched(sessions, meetings, "meeting_key"),
        "session_without_updates": _count_unmatched(
            sessions, car_counts, "session_key"
        ),
        "update_without_session": _count_unmatched(car_counts, sessions, "session_key"),
        "update_without_position": _aggregate_check_counts(car_counts, col("bad")),
        "update_without_driver": _count_unlisted_cars(car_counts, feeds),
    }
    return union_with_label("check_name", checks)


def _aggregate_check_counts(df: DataFrame, failed: Column) -> DataFrame:
    return df.agg(
        zeroifnull(F.sum("count")).alias("checked"),
        zeroifnull(F.sum(failed)).alias("failed"),
    )


def _count_not_found(df: DataFrame) -> DataFrame:
    return _aggregate_check_counts(df, when(col("found").isNull(), col("count")))


def _build_key_lookup(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys).distinct().withColumn("found", lit(True))


def _count_unmatched(df: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    key_counts = df.groupBy(key).agg(F.sum("count").alias("count"))
    return _count_not_found(
        key_counts.join(_build_key_lookup(reference, key), key, "left")
    )


def _count_unlisted_cars(car_counts: DataFrame, feeds: Feeds) -> DataFrame:
    """Count position updates for cars that are missing from the entry list.

    Cars are joined to entry lists by meeting, so sessions do not fan out across seasons.
    """
    meetings = feeds.meetings.select("meeting_key", "season_id").distinct()
    driver_numbers = feeds.drivers.select("season_id", "driver_number").distinct()
    entrant_key = ["meeting_key", "driver_number"]
    entrants = _build_key_lookup(
        meetings.join(driver_numbers, "season_id"), *entrant_key
    )
    sessions = feeds.sessions.select("session_key", "meeting_key").distinct()
    matched_sessions = sessions.join(meetings, "meeting_key", "left_semi")
    joined = car_counts.join(matched_sessions, "session_key").join(
        entrants, entrant_key, "left"
    )
    return _count_not_found(
        joined.groupBy(*CAR, "count").agg(F.max("found").alias("found"))
    )
