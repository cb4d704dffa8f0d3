"""Fill gaps in the stored facts from the feeds when season files are missing or omit a meeting.

A gap is a season and track with no rows in a fact table. It is filled entirely from the first
matching feed meeting, so a result never mixes file and feed data. Existing rows are never modified.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    create_map,
    explode,
    isnull,
    lit,
    when,
)

from lapledger.functions.cells import UNKNOWN
from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import first_row_per_key
from lapledger.operators.ordered import row_number, ordered_scan
from lapledger.plans.feeds.build import ranked_entries
from lapledger.plans.feeds.dimensions import with_meeting_number
from lapledger.plans.feeds.records import Feeds
from lapledger.plans.feeds.sessions import QUALIFYING, RACE
from lapledger.plans.seasons.codes import with_codes
from lapledger.plans.seasons.store import SeasonStore
from lapledger.runtime import run_concurrently, stage
from lapledger.schemas import FACT_TABLES, QUALIFYING_RESULTS, RACE_RESULTS, TableSpec
from lapledger.sinks.parquet import replace_folder

logger = logging.getLogger(__name__)

SKIPPED_MEETINGS = TableSpec(
    "skipped_meetings",
    "season_id bigint, race_id bigint, meeting_key bigint, track string",
)

_SESSION_BY_TABLE = {QUALIFYING_RESULTS.name: QUALIFYING, RACE_RESULTS.name: RACE}
_MEETING_KEY = ["season_id", "track_code"]


def fact_source() -> Column:
    """Return a stored fact's source: `files` if it has a `line_id`, otherwise `feeds`."""
    return when(isnull("line_id"), "feeds").otherwise("files")


def fill_gaps(store: SeasonStore, feeds: Feeds, codes: DataFrame) -> DataFrame:
    """Append feed results for every gap, mapping names to codes with the code lines in `codes`.

    New IDs continue from the table's last ID, ordered by season, race and position. Each table's
    append is atomic and reruns are idempotent, so an interrupted run is safe to retry. Meetings
    without a track code are written to `skipped_meetings`. Returns the cumulative counts of
    `meetings` and `facts` loaded from feeds, per fact table and season.
    """
    store.create()
    named_codes = codes.dropna(subset="name")
    column_renames = {"meeting_no": "race_id", "circuit_short_name": "track"}
    feed_meetings = with_meeting_number(feeds.meetings).withColumnsRenamed(
        column_renames
    )
    meetings = stage(with_codes(feed_meetings, named_codes, kinds=["track"]))
    is_skipped = col("track_code") == UNKNOWN

    gaps = stage(_find_missing_meetings(store, meetings.filter(~is_skipped)))
    results = stage(_build_missing_results(feeds, gaps))

    def append_facts(spec: TableSpec) -> None:
        table_results = results.filter(col("fact_table") == spec.name)
        if not table_results.isEmpty():
            numbered = ordered_scan(
                table_results, [], ["season_id", "race_id", "position"], id=row_number()
            )
            facts = numbered.withColumn("id", col("id") + store.last_id(spec))
            coded = with_codes(facts, named_codes, kinds=["driver", "constructor"])
            store.table(spec).append_whole(coded)

    def report_skipped() -> None:
        skipped = meetings.filter(is_skipped).select(SKIPPED_MEETINGS.columns)
        if count := replace_folder(skipped, store.root, SKIPPED_MEETINGS.name):
            logger.warning(
                "%d meeting(s) lack a track code; see %s", count, SKIPPED_MEETINGS.name
            )

    run_concurrently(
        store.spark,
        report_skipped,
        *[partial(append_facts, spec) for spec in FACT_TABLES],
    )
    return _build_gap_fill_report(store)


def _find_missing_meetings(store: SeasonStore, meetings: DataFrame) -> DataFrame:
    """Return the first meeting per season and track, once for each `fact_table` that lacks it."""
    session_map = create_map(
        *[lit(item) for pair in _SESSION_BY_TABLE.items() for item in pair]
    )
    first_meetings = first_row_per_key(meetings, _MEETING_KEY, "race_id").select(
        *_MEETING_KEY,
        "race_id",
        "meeting_key",
        "year",
        explode(session_map).alias("fact_table", "wanted"),
    )
    existing_keys = store.facts().select("fact_table", *_MEETING_KEY).distinct()
    return first_meetings.join(existing_keys, existing_keys.columns, "left_anti")


def _build_missing_results(feeds: Feeds, gaps: DataFrame) -> DataFrame:
    """Build the entries that fill the gaps, aggregating feed updates for those meetings only."""
    entries = ranked_entries(
        feeds.for_meetings(gaps.select("season_id", "meeting_key").distinct())
    )
    return join_lookup(entries, gaps, ["season_id", "meeting_key", "wanted"]).select(
        "fact_table",
        *_MEETING_KEY,
        "race_id",
        "year",
        "position",
        col("driver_name").alias("driver"),
        col("team_name").alias("team"),
    )


def _build_gap_fill_report(store: SeasonStore) -> DataFrame:
    grouped_facts = (
        store.facts()
        .filter(fact_source() == "feeds")
        .groupBy("fact_table", "season_id")
    )
    report = stage(
        grouped_facts.agg(
            count_distinct("track_code").alias("meetings"), F.count("*").alias("facts")
        )
    )
    replace_folder(report, store.root, "filled_seasons")
    for row in report.groupBy("fact_table").sum("meetings", "facts").collect():
        logger.info(
            "%s: %d meeting(s) with %d facts are from feeds; see filled_seasons", *row
        )
    return report
