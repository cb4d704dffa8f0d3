"""Merge provisional and corrected race file versions into the current race classification."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    struct,
)

from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import first_row_per_key, union_by_name
from lapledger.runtime import run_with_metrics
from lapledger.schemas import TableSpec
from lapledger.sinks.versioned import VersionedTable
from lapledger.sources.csv_files import parse_result_rows
from lapledger.sources.downloads import filter_successful_downloads

logger = logging.getLogger(__name__)

# A merge rewrites the seasons that have a new file version. `edition` is a season's latest version.
CLASSIFICATIONS = TableSpec(
    "race_classifications",
    "season_id bigint, track string, driver string, position string, team string, "
    "first_file_id bigint, last_file_id bigint, revisions bigint, withdrawn boolean, "
    "edition bigint",
    key=("season_id",),
)
_ENTRY_KEY = ["season_id", "track", "driver"]


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int
    withdrawn: int


def get_first_versions(downloads: DataFrame) -> DataFrame:
    """Return the first successful download of each season's race file."""
    versions = filter_successful_downloads(downloads, ["race"])
    first_ids = versions.groupBy("season_id").agg(F.min("file_id").alias("file_id"))
    return versions.join(first_ids.select("file_id"), "file_id", "left_semi")


def merge_versions(table: VersionedTable, downloads: DataFrame) -> MergeCounts:
    """Merge all file versions newer than each season's stored version in a single pass.

    Entries missing from their season's latest version are soft-deleted by setting `withdrawn`.
    """
    stored = table.read()
    applied_versions = stored.groupBy("season_id").agg(
        F.max("edition").alias("applied")
    )
    new_versions = join_lookup(
        filter_successful_downloads(downloads, ["race"]),
        applied_versions,
        ["season_id"],
        "left",
    ).filter(col("applied").isNull() | (col("file_id") > col("applied")))
    latest_versions = new_versions.groupBy("season_id").agg(
        F.max("file_id").alias("edition")
    )
    history = union_by_name(
        [stored.drop("edition"), _parse_version_entries(new_versions)]
    )
    merged = _collapse_entry_history(
        join_lookup(history, latest_versions, ["season_id"])
    )

    was_withdrawn = col("was_withdrawn")
    is_withdrawn = col("withdrawn")
    _, metrics = run_with_metrics(
        lambda df: table.commit(table.next_version(), df),
        merged,
        inserted=count_if(was_withdrawn.isNull()),
        updated=count_if(
            was_withdrawn.isNotNull()
            & (col("revised") | (was_withdrawn & ~is_withdrawn))
        ),
        withdrawn=count_if(is_withdrawn & ~was_withdrawn.eqNullSafe(True)),
    )
    counts = MergeCounts(**metrics)
    logger.info("%s: %s", table.spec.name, counts)
    return counts


def _parse_version_entries(versions: DataFrame) -> DataFrame:
    rows = parse_result_rows(versions, ["race"]).dropna(subset=["track", "driver"])
    entries = first_row_per_key(
        rows.select(*_ENTRY_KEY, "file_id", "line_id", "position", "team"),
        [*_ENTRY_KEY, "file_id"],
        "line_id",
    )
    return entries.select(
        *_ENTRY_KEY,
        "position",
        "team",
        col("file_id").alias("first_file_id"),
        col("file_id").alias("last_file_id"),
        lit(0).alias("revisions"),
    )


def _collapse_entry_history(history: DataFrame) -> DataFrame:
    """Aggregate each entry's stored row and later versions into one row."""
    current_values = struct("position", "team")
    previous_values = lag(current_values).over(
        Window.partitionBy(*_ENTRY_KEY).orderBy("last_file_id")
    )
    return (
        history.withColumn(
            "differs", coalesce(previous_values != current_values, lit(False))
        )
        .groupBy(*_ENTRY_KEY, "edition")
        .agg(
            max_by("position", "last_file_id").alias("position"),
            max_by("team", "last_file_id").alias("team"),
            F.min("first_file_id").alias("first_file_id"),
            F.max("last_file_id").alias("last_file_id"),
            (F.sum("revisions") + count_if("differs")).alias("revisions"),
            (F.max("last_file_id") < col("edition")).alias("withdrawn"),
            bool_or("differs").alias("revised"),
            bool_or("withdrawn").alias("was_withdrawn"),
        )
    )
