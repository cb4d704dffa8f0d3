"""Tests for every query on the sample, edge-case and empty tables."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from lapledger.cli import discover_queries
from lapledger.plans.championship import queries as championship
from lapledger.plans.championship import sql as championship_sql
from lapledger.plans.feeds import queries as feeds
from lapledger.plans.feeds import sql as feeds_sql
from lapledger.plans.quality import queries as quality
from lapledger.plans.quality import sql as quality_sql
from lapledger.plans.ratings import queries as ratings
from lapledger.plans.ratings import sql as ratings_sql
from lapledger.plans.reports import queries as reports
from lapledger.plans.reports import sql as reports_sql
from lapledger.plans.results import queries as results
from lapledger.plans.results import sql as results_sql
from lapledger.plans.seasons import queries as seasons
from lapledger.plans.seasons import sql as seasons_sql
from lapledger.plans.steps import sql as steps_sql
from lapledger.plans.timeline import queries as timeline
from lapledger.plans.timeline import sql as timeline_sql
from lapledger.schemas import INPUT_SCHEMAS
from tests.compare import assert_same_table, run_sql
from tests.tables import write_tables

QUERIES = discover_queries()
QUERY_PROPERTY = "lapledger.test.query"

SQL = {
    seasons.load_seasons: seasons_sql.LOADED_FACTS,
    seasons.load_season_files: seasons_sql.FACTS_LOADED_FROM_FILES,
    seasons.load_code_dimensions: seasons_sql.CODE_DIMENSIONS,
    seasons.insert_new_codes: seasons_sql.DIMENSIONS_WITH_NEW_CODES,
    seasons.rerun_season_load: seasons_sql.FACTS_LOADED_TWICE,
    seasons.replace_loaded_year: seasons_sql.FACTS_WITH_LAST_YEAR_RELOADED,
    seasons.fill_results_from_feeds: seasons_sql.FACTS_FILLED_FROM_FEEDS,
    seasons.merge_season_corrections: seasons_sql.MERGED_CLASSIFICATIONS,
    seasons.rejected_rows: seasons_sql.REJECTED_ROWS,
    seasons.load_counts: seasons_sql.LOAD_COUNTS,
    seasons.scan_season_files: seasons_sql.RESULT_FILE_ROWS,
    feeds.season_drivers: feeds_sql.SEASON_DRIVERS,
    feeds.chosen_sessions: feeds_sql.CHOSEN_SESSIONS,
    feeds.filter_meetings: feeds_sql.FILTERED_MEETINGS,
    feeds.scan_position_responses: feeds_sql.POSITION_RESPONSE_ROWS,
    reports.list_constructors: reports_sql.CONSTRUCTOR_LIST,
    reports.driver_roster: reports_sql.DRIVER_ROSTER,
    reports.list_tracks: reports_sql.TRACK_LIST,
    reports.race_calendar: reports_sql.RACE_CALENDAR,
    reports.track_position_changes: reports_sql.TRACK_POSITION_CHANGES,
    reports.top_gainers: reports_sql.TOP_GAINERS,
    reports.podium_counts: reports_sql.PODIUM_COUNTS,
    reports.driver_standings: reports_sql.DRIVER_STANDINGS,
    reports.constructor_standings: reports_sql.CONSTRUCTOR_STANDINGS,
    reports.best_finish: reports_sql.BEST_FINISHES,
    reports.teammate_duels: reports_sql.TEAMMATE_DUELS,
    reports.publish_reports: reports_sql.REPORT_ROW_COUNTS,
    results.meeting_entries: results_sql.MEETING_ENTRIES,
    results.standings_from_files: results_sql.STANDINGS_FROM_FILES,
    results.archive_from_files: results_sql.MEETINGS_FROM_FILES,
    results.grid_drop_recovery: results_sql.GRID_DROP_RECOVERY,
    results.team_reliability: results_sql.TEAM_RELIABILITY,
    results.constructor_name_history: results_sql.CONSTRUCTOR_NAME_HISTORY,
    results.qualifying_lap_times: results_sql.QUALIFYING_LAP_TIMES,
    results.race_finish_times: results_sql.RACE_FINISH_TIMES,
    results.teammate_pace_gaps: results_sql.TEAMMATE_PACE_GAPS,
    results.track_lap_records: results_sql.TRACK_LAP_RECORDS,
    championship.championship_progression: championship_sql.CHAMPIONSHIP_PROGRESSION,
    championship.title_deciding_rounds: championship_sql.TITLE_DECIDING_ROUNDS,
    championship.season_rankings: championship_sql.SEASON_RANKINGS,
    championship.rescored_standings: championship_sql.RESCORED_STANDINGS,
    championship.points_rollup: championship_sql.POINTS_ROLLUP,
    championship.driver_form: championship_sql.DRIVER_FORM,
    championship.driver_team_stints: championship_sql.DRIVER_TEAM_STINTS,
    championship.position_transitions: championship_sql.POSITION_TRANSITIONS,
    championship.circuit_predictability: championship_sql.CIRCUIT_PREDICTABILITY,
    championship.head_to_head: championship_sql.HEAD_TO_HEAD,
    timeline.position_stints: timeline_sql.POSITION_STINTS,
    timeline.time_in_lead: timeline_sql.TIME_IN_LEAD,
    timeline.running_order_snapshots: timeline_sql.RUNNING_ORDER_SNAPSHOTS,
    timeline.late_update_audit: timeline_sql.LATE_UPDATE_AUDIT,
    timeline.overtakes: timeline_sql.OVERTAKES,
    quality.download_audit: quality_sql.DOWNLOAD_AUDIT,
    quality.feed_integrity_checks: quality_sql.FEED_INTEGRITY_CHECKS,
    quality.result_file_checks: quality_sql.RESULT_FILE_CHECKS,
    quality.awarded_points_check: quality_sql.AWARDED_POINTS_CHECK,
    quality.reconcile_feed_with_files: quality_sql.FEED_AGAINST_FILES,
    quality.archive_integrity_checks: quality_sql.ARCHIVE_INTEGRITY_CHECKS,
    quality.unnest_ranked_lists: quality_sql.LIST_ENTRIES,
    quality.unmapped_names: quality_sql.UNMAPPED_NAMES,
    quality.alias_groups: quality_sql.ALIAS_GROUPS,
    ratings.teammate_groups: ratings_sql.TEAMMATE_GROUPS,
    ratings.distance_to_a_winner: ratings_sql.WINNER_DISTANCES,
    ratings.driver_elo_ratings: ratings_sql.ELO_RATINGS,
    ratings.qualifying_strengths: ratings_sql.QUALIFYING_STRENGTHS,
    ratings.driver_prestige: ratings_sql.DRIVER_PRESTIGE,
}
SQL |= {
    query: getattr(steps_sql, name.upper())
    for name, query in QUERIES.items()
    if query.__module__.startswith("lapledger.plans.steps.")
}

# Matches cross joins, Python UDFs, and windows that sort a whole table in a single partition.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, as_if_huge, data_root, awkward_dir, tmp_path_factory):
    if request.param == "sample":
        yield f"{data_root}/sf0.001"
    elif request.param == "empty":
        yield write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
        )
    else:
        with as_if_huge():
            yield awkward_dir


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored_plans(spark):
    """Capture the plans of staged, written and checkpointed DataFrames, keyed by query name."""
    plans = defaultdict(list)

    def with_plan_capture(action, get_df):
        def record_and_run(target, *args, **kwargs):
            name = spark.sparkContext.getLocalProperty(QUERY_PROPERTY)
            plans[name].append(get_executed_plan(get_df(target)))
            return action(target, *args, **kwargs)

        return record_and_run

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        write = with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df)
        patch.setattr(DataFrameWriter, "parquet", write)
        patch.setattr(
            df_class,
            "checkpoint",
            with_plan_capture(df_class.checkpoint, lambda df: df),
        )
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir, stored_plans):
    """Run the selected queries concurrently, since small Spark jobs spend most time waiting."""

    def run_query(name):
        spark.sparkContext.setLocalProperty(QUERY_PROPERTY, name)
        df = QUERIES[name](spark, data_dir)
        table = df.toArrow()
        return [*stored_plans.pop(name, []), get_executed_plan(df)], table

    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_scalable_plan_and_matches_reference_sql(outcomes, data_dir, name):
    plans, table = outcomes[name].result()
    assert not [plan for plan in plans if UNSCALABLE_PLAN_PATTERN.search(plan)]
    if name.startswith("stream_") and table.num_rows:
        assert len(plans) > 3, "the batches of a stream must be seen too"
    if QUERIES[name] in SQL:
        assert_same_table(table, run_sql(data_dir, SQL[QUERIES[name]]))
