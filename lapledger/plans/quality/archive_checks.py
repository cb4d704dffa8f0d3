"""Data quality checks on the stored ranked lists and the IDs they reference."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    posexplode_outer,
    when,
    zeroifnull,
)

from lapledger.functions.json_arrays import count_null_elements
from lapledger.functions.ranked_lists import decode_list
from lapledger.operators.rankings import list_entries
from lapledger.plans.archive import Archive
from lapledger.runtime import stage
from lapledger.schemas import TableSpec

UNREADABLE_LISTS = TableSpec(
    "unreadable_lists",
    "season_id bigint, race_id bigint, meeting_key string, list_name string, list_text string",
)


def unpivot_stored_lists(race_results: DataFrame) -> DataFrame:
    """Unpivot each meeting into two rows with `list_name` and the raw `list_text`."""
    list_names = {"quali_positions": "qualifying", "race_positions": "race"}
    id_columns = ["season_id", "race_id", "meeting_key", "year"]
    return race_results.withColumnsRenamed(list_names).unpivot(
        id_columns, list(list_names.values()), "list_name", "list_text"
    )


def decode_stored_lists(race_results: DataFrame) -> DataFrame:
    """Decode each stored `list` once and stage it, keeping `list_text` only if decoding fails."""
    decoded = unpivot_stored_lists(race_results).withColumn(
        "list", decode_list("list_text")
    )
    return stage(
        decoded.withColumn("list_text", when(isnull("list"), col("list_text")))
    )


def explode_decoded_lists(decoded_lists: DataFrame) -> DataFrame:
    """Explode the output of `decode_stored_lists` to one row per entry, without validating IDs."""
    return list_entries(decoded_lists, "list").select(
        "season_id",
        "race_id",
        "list_name",
        "position",
        "year",
        "driver_id",
        "constructor_id",
    )


def unreadable_lists(decoded_lists: DataFrame) -> DataFrame:
    """Return the lists that are not a single valid JSON array. Reports treat these as empty."""
    return decoded_lists.filter(isnull("list"))


def check_season_integrity(archive: Archive) -> DataFrame:
    """Count duplicate meetings, missing tracks, nulls, empty lists and unknown IDs per season."""
    meeting_counts = (
        archive.meetings_with_track("left")
        .groupBy("season_id")
        .agg(
            count("*").alias("meetings"),
            (count("*") - count_distinct("meeting_key")).alias("repeated_meetings"),
            count_if(col("track_id").isNull()).alias("without_track"),
        )
    )
    unknown_cols = {
        f"unknown_{kind}s": when(
            col(f"{kind}_name").isNull(), col("entries")
        ).otherwise(0)
        for kind in ("driver", "constructor")
    }
    list_counts = (
        _count_by_ids(archive.race_results)
        .join(archive.drivers, ["season_id", "driver_id"], "left")
        .join(archive.constructors, ["season_id", "constructor_id"], "left")
        .withColumns(unknown_cols)
        .groupBy("season_id")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("entries", "holes", "empty_lists", *unknown_cols)
            ]
        )
    )
    return meeting_counts.join(list_counts, "season_id")


def _count_by_ids(race_results: DataFrame) -> DataFrame:
    """Count entries per season, driver ID and constructor ID.

    List-level metrics are attributed to each list's first element to avoid double counting.
    """
    entry_count = array_size(array_compact("list"))
    has_nulls = entry_count < array_size("list")
    elements = (
        unpivot_stored_lists(race_results)
        .withColumn("list", decode_list("list_text"))
        .select(
            "season_id",
            "list",
            when(has_nulls, count_null_elements("list_text"))
            .otherwise(0)
            .alias("holes"),
            (zeroifnull(entry_count) == 0).alias("is_empty"),
        )
        .select("*", posexplode_outer("list").alias("index", "entry"))
    )
    is_first_element = zeroifnull("index") == 0
    return elements.groupBy("season_id", "entry.driver_id", "entry.constructor_id").agg(
        count("entry").alias("entries"),
        F.sum(when(is_first_element, col("holes")).otherwise(0)).alias("holes"),
        count_if(is_first_element & col("is_empty")).alias("empty_lists"),
    )
