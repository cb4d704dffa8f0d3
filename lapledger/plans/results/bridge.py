"""Convert season files to the nested model so that every report can also run on them."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from lapledger.functions.cells import UNKNOWN, rank
from lapledger.functions.ranked_lists import ID_FIELDS, LIST_COLUMNS, collect_entries
from lapledger.operators.joins import LookupTable
from lapledger.plans.archive import Archive
from lapledger.plans.results.entries import ENTRY_KEY, filter_identified_facts
from lapledger.plans.seasons.codes import (
    get_first_name_per_code,
    get_code_pairs_by_file,
    join_by_kind,
)
from lapledger.plans.seasons.files import SeasonFiles
from lapledger.runtime import stage
from lapledger.schemas import (
    FACT_TABLES,
    NAME_COLUMNS,
    QUALIFYING_RESULTS,
    RACE_RESULTS,
    TableSpec,
)

logger = logging.getLogger(__name__)

DROPPED_ENTRIES = TableSpec(
    "dropped_entries",
    "reason string, fact_table string, season_id bigint, file_id bigint, line_id bigint, "
    "track string, driver string, position int",
)

_LIST_COLUMN_BY_TABLE = dict(zip([spec.name for spec in FACT_TABLES], LIST_COLUMNS))
_MEETING_KEY = ["season_id", "track_code"]


class BridgeResult(NamedTuple):
    """The nested model and the rows that have a position but were excluded from its ranked lists."""

    archive: Archive
    dropped: DataFrame


def as_archive(files: SeasonFiles) -> Archive:
    """Return the nested model built by `bridge`, logging only a count of dropped rows per reason."""
    archive, dropped_df = bridge(files)
    for reason, line_count in dropped_df.groupBy("reason").count().collect():
        logger.warning("%d line(s) are in no list: %s", line_count, reason)
    return archive


def bridge(files: SeasonFiles) -> BridgeResult:
    """Build the four nested tables and report dropped rows. Meetings are keyed by season and track.

    Meeting IDs are assigned in order of first race line, with qualifying-only meetings last.
    Driver and team IDs are assigned in code order. A driver's team comes from their last entry.
    Dates, countries and locations are null because the files do not contain them.

    Rows are dropped as `unknown_track`, `unknown_driver`, `repeated_entry` (a duplicate entry for
    a driver at a track) or `position_taken` (a driver with a lower ID has the same position).
    """
    line_key = struct("fact_table", "file_id", "line_id")
    facts_df = stage(
        files.facts().withColumns({"position": rank("position"), "line": line_key})
    )
    entries_df = stage(_get_first_facts(facts_df))
    names_df = get_first_name_per_code(get_code_pairs_by_file(files.codes))
    dimensions = {
        kind: stage(_build_dimension(entries_df, names_df, kind))
        for kind in NAME_COLUMNS
    }

    def with_ids(
        df: DataFrame, *kinds: str, asked: DataFrame | None = None
    ) -> DataFrame:
        joined_df = df
        for kind in kinds:
            lookup = LookupTable(
                dimensions[kind], ["season_id", f"{kind}_code"], asked or df
            )
            joined_df = lookup.join(joined_df, "left")
        return joined_df

    # A meeting has at most two rows per driver here, so the slot and list aggregations share a shuffle.
    slots_df = (
        with_ids(entries_df, "driver", "constructor")
        .repartition(*_MEETING_KEY)
        .groupBy(*_MEETING_KEY, "fact_table", "position")
        .agg(
            F.max("year").alias("year"),
            min_by(struct(*ID_FIELDS), "driver_id").alias("holder"),
            min_by("line", "driver_id").alias("line"),
        )
    )
    last_team = max_by("constructor_code", struct(_is_race(), "line"))
    drivers_df = entries_df.groupBy("season_id", "driver_code").agg(
        last_team.alias("constructor_code")
    )
    null_string = lit(None).cast("string")
    sparse_archive = Archive.of(
        constructors=dimensions["constructor"].drop("constructor_code"),
        drivers=with_ids(drivers_df, "driver", "constructor")
        .dropna(subset="driver_id")
        .selectExpr(
            "season_id", "driver_id", "driver_name", "constructor_name AS team_name"
        )
        .withColumn("country_code", null_string),
        tracks=dimensions["track"]
        .withColumnRenamed("track_code", "circuit_key")
        .withColumns({"country_name": null_string, "location": null_string}),
        race_results=stage(_build_meetings(slots_df, dimensions["track"])),
    )
    dropped_df = with_ids(
        _find_dropped_facts(facts_df, entries_df, slots_df),
        "track",
        "driver",
        asked=facts_df,
    )
    return BridgeResult(
        Archive.from_sparse(sparse_archive.table), _with_drop_reason(dropped_df)
    )


def _is_race() -> Column:
    return col("fact_table") == RACE_RESULTS.name


def _get_first_facts(facts_df: DataFrame) -> DataFrame:
    """Return each entry's first row per fact table, using the race row's year and team if present.

    Both tables share one aggregation, which carries only the columns needed for the ranked lists.
    """
    fact = struct("file_id", "line_id", "position", "year", "constructor_code")
    first_fact_aggs = [
        F.min(when(col("fact_table") == name, fact)).alias(name)
        for name in _LIST_COLUMN_BY_TABLE
    ]
    preferred_fact = coalesce(RACE_RESULTS.name, QUALIFYING_RESULTS.name)
    shared_columns = {
        name: preferred_fact[name] for name in ("year", "constructor_code")
    }
    line_key = struct("fact_table", "fact.file_id", "fact.line_id").alias("line")
    return (
        filter_identified_facts(facts_df)
        .groupBy(*ENTRY_KEY)
        .agg(*first_fact_aggs)
        .withColumns(shared_columns)
        .unpivot(
            [*ENTRY_KEY, *shared_columns],
            list(_LIST_COLUMN_BY_TABLE),
            "fact_table",
            "fact",
        )
        .filter(isnotnull("fact"))
        .select("fact_table", *ENTRY_KEY, *shared_columns, "fact.position", line_key)
    )


def _build_dimension(
    entries_df: DataFrame, names_df: DataFrame, kind: str
) -> DataFrame:
    code_column = f"{kind}_code"
    first_occurrence = F.min(struct(~_is_race(), "line")).alias("first")
    used_codes_df = entries_df.groupBy("season_id", code_column).agg(first_occurrence)
    named_codes_df = join_by_kind(
        used_codes_df, names_df, kind, {code_column: "code"}, "name"
    ).dropna(subset="name")
    window = Window.partitionBy("season_id").orderBy(
        "first" if kind == "track" else code_column
    )
    surrogate_key = row_number().over(window).cast("long").alias(f"{kind}_id")
    return named_codes_df.select(
        "season_id", surrogate_key, col("name").alias(f"{kind}_name"), code_column
    )


def _build_meetings(slots_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    list_aggs = [
        collect_entries((col("fact_table") == fact_table) & isnotnull("holder")).alias(
            column
        )
        for fact_table, column in _LIST_COLUMN_BY_TABLE.items()
    ]
    flattened_df = slots_df.select("*", "holder.*")
    meetings_df = flattened_df.groupBy(*_MEETING_KEY).agg(
        F.max("year").alias("year"), *list_aggs
    )
    return meetings_df.join(tracks_df, _MEETING_KEY).select(
        "season_id",
        col("track_id").alias("race_id"),
        concat_ws("-", *_MEETING_KEY).alias("meeting_key"),
        col("track_code").alias("circuit_key"),
        lit(None).cast("string").alias("date"),
        "year",
        *LIST_COLUMNS,
    )


def _find_dropped_facts(
    facts_df: DataFrame, entries_df: DataFrame, slots_df: DataFrame
) -> DataFrame:
    """Return fact rows that have a position but no ranked-list slot. Only these need an ID lookup."""
    # Force sort-merge joins: line numbers compress so well that Spark would broadcast millions of them.
    return (
        facts_df.dropna(subset="position")
        .join(slots_df.select("line").hint("merge"), "line", "left_anti")
        .join(
            entries_df.select("line", lit(True).alias("is_entry")).hint("merge"),
            "line",
            "left",
        )
    )


def _with_drop_reason(dropped_df: DataFrame) -> DataFrame:
    reason = (
        when((col("track_code") == UNKNOWN) | isnull("track_id"), "unknown_track")
        .when((col("driver_code") == UNKNOWN) | isnull("driver_id"), "unknown_driver")
        .when(isnull("is_entry"), "repeated_entry")
        .otherwise("position_taken")
    )
    return dropped_df.withColumn("reason", reason).select(DROPPED_ENTRIES.columns)
