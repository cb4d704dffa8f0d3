"""Consolidate race results from overlapping sources into one master table.

Each season comes entirely from the highest-priority source that has results for it. Race IDs and
name spellings differ between sources, so filling gaps from another source would duplicate races.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, collect_set, isnull, lit, when

from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import union_with_label
from lapledger.plans.archive import Archive
from lapledger.runtime import run_concurrently, stage
from lapledger.sinks.parquet import replace_folder

logger = logging.getLogger(__name__)

HISTORY_TABLE = "race_history"
SEASON_SOURCES_TABLE = "season_sources"


def consolidate_sources(sources: Mapping[str, Archive], root: str) -> DataFrame:
    """Write the results of `sources`, highest priority first, overwriting any previous output.

    Returns `race_history` as read back from storage. Also writes `season_sources`, which records
    each season's selected `source` and lists the unused ones in `passed_over`.
    """
    spark = next(iter(sources.values())).race_results.sparkSession
    staged = run_concurrently(
        spark, *[partial(_stage_results, source) for source in sources.values()]
    )
    results = union_with_label("source", dict(zip(sources, staged)))

    ranked_sources = array_intersect(lit(list(sources)), collect_set("source"))
    season_sources = stage(
        results.groupBy("season_id").agg(
            ranked_sources[0].alias("source"),
            F.slice(ranked_sources, 2, len(sources)).alias("passed_over"),
        )
    )
    history = join_lookup(results, season_sources, ["season_id", "source"]).select(
        "season_id",
        "race_id",
        "position",
        "source",
        "year",
        "track_name",
        "driver_name",
        "constructor_name",
    )
    row_count = replace_folder(history, root, HISTORY_TABLE)
    season_count = replace_folder(season_sources, root, SEASON_SOURCES_TABLE)
    logger.info(
        "%d results of %d seasons; %s says where from",
        row_count,
        season_count,
        SEASON_SOURCES_TABLE,
    )
    return spark.read.schema(history.schema).parquet(f"{root}/{HISTORY_TABLE}")


def _stage_results(source: Archive) -> DataFrame:
    """Stage the race entries from each meeting's first record. Unknown names are null."""
    fallback_key = when(isnull("meeting_key"), col("race_id"))
    first_records = source.race_results.groupBy(
        "season_id", "meeting_key", fallback_key
    ).agg(F.min("race_id").alias("race_id"))
    meetings = source.meetings_with_track("left").join(
        first_records, ["season_id", "race_id"], "semi"
    )
    drivers = source.drivers.select("season_id", "driver_id", "driver_name")
    name_columns = ["track_name", "driver_name", "constructor_name"]
    return stage(
        source.with_meetings(meetings)
        .race_entries()
        .join(drivers, ["season_id", "driver_id"], "left")
        .join(source.constructors, ["season_id", "constructor_id"], "left")
        .select("season_id", "race_id", "position", "year", *name_columns)
    )
