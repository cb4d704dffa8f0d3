"""Parsers for feed responses: JSON arrays of objects in which element order matters."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, posexplode, when

from lapledger.functions.json_arrays import array_length, parse_object_array
from lapledger.runtime import run_with_metrics, stage
from lapledger.sources.downloads import (
    FEED_KINDS,
    is_successful,
    filter_successful_downloads,
)

logger = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("file_id", "season_id", "request_key")

# The fields read from each feed. Others are ignored.
FEED_FIELDS = {
    "drivers": "driver_number bigint, full_name string, team_name string, country_code string",
    "meetings": (
        "year int, meeting_key bigint, circuit_key bigint, circuit_short_name string, "
        "country_name string, location string, date_start string"
    ),
    "sessions": "session_key bigint, session_name string",
    "position": "driver_number bigint, position int, date string",
}


def parse_response_elements(downloads: DataFrame, kind: str) -> DataFrame:
    """Parse a feed's successful responses into one row per array element.

    `element_no` is the 1-based index, and `is_record` indicates whether the element is an object.
    A body that is not a single complete JSON array produces no rows.
    """
    return _explode_records(_parse_responses(downloads, kind))


def staged_elements(downloads: DataFrame, kind: str) -> tuple[DataFrame, int]:
    """Like `parse_response_elements`, but also count malformed bodies, parsing each only once."""
    malformed_count = count_if(isnull("records"))
    parsed, metrics = run_with_metrics(
        stage, _parse_responses(downloads, kind), unreadable=malformed_count
    )
    return _explode_records(parsed), metrics["unreadable"]


def _parse_responses(downloads: DataFrame, kind: str) -> DataFrame:
    records = parse_object_array("body", FEED_FIELDS[kind])
    return filter_successful_downloads(downloads, [kind]).select(
        *_LINEAGE_COLUMNS, records.alias("records")
    )


def _explode_records(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        *_LINEAGE_COLUMNS, posexplode("records").alias("index", "record")
    ).select(
        *_LINEAGE_COLUMNS,
        (col("index") + 1).cast("long").alias("element_no"),
        col("record").isNotNull().alias("is_record"),
        "record.*",
    )


def skip_reason() -> Column:
    """Return the reason a response is skipped ("failed" or "unreadable"), or null if valid."""
    return when(~is_successful(), "failed").when(
        array_length("body").isNull(), "unreadable"
    )


def find_skipped_responses(downloads: DataFrame) -> DataFrame:
    """Return the failed or malformed feed downloads with a `reason` column."""
    responses = downloads.filter(col("kind").isin(*FEED_KINDS))
    return responses.withColumn("reason", skip_reason()).filter(
        col("reason").isNotNull()
    )


def count_failed(downloads: DataFrame) -> int:
    """Count failed feed downloads without reading `body`."""
    return downloads.filter(col("kind").isin(*FEED_KINDS) & ~is_successful()).count()


def log_skipped(failed_count: int, malformed_count: int) -> None:
    logger.info(
        "skipped %d failed and %d unreadable response(s)", failed_count, malformed_count
    )
