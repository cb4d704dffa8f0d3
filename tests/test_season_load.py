"""Tests for the season load, using a small dataset with hand-computed expected results."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from lapledger.plans.quality.queries import suggest_name_codes
from lapledger.plans.reports.standings import compute_driver_points
from lapledger.plans.results.bridge import as_archive
from lapledger.plans.seasons import corrections, queries, resume, sql
from lapledger.plans.seasons.accounting import reconcile_load_counts
from lapledger.plans.seasons.backfill import backfill
from lapledger.plans.seasons.codes import with_codes
from lapledger.plans.seasons.files import MissingFilesError, SeasonFiles
from lapledger.plans.seasons.load import LoadCounts, load, replace_year, with_ids
from lapledger.plans.seasons.store import REJECTED_LINES, SeasonStore
from lapledger.schemas import NAME_COLUMNS, RACE_RESULTS
from lapledger.sinks.versioned import VersionedTable
from lapledger.sources.tables import read_input
from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.examples import FILES
from tests.tables import START, write_files, write_tables

RACE_FACTS = [
    (1, 2030, "ALPHAX", "AD07", "RED", "1", 2),
    (2, 2030, "ALPHAX", "BO03", "UNKNOWN", "2", 1),
    (3, 2030, "ALPHAX", "CY09", "GRN", "NC", 3),
    (4, 2030, "UNKNOWN", "UNKNOWN", "BLU", "DQ", None),
    (5, 2031, "ALPHAX", "BO03", "BLU", "1", None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("files"), FILES)


@pytest.fixture(scope="module")
def files(spark, folder):
    return SeasonFiles.from_csv(spark, folder)


@pytest.fixture
def store(spark, tmp_path):
    return SeasonStore(spark, str(tmp_path / "store"))


def read_race_facts(store):
    facts = store.table(RACE_RESULTS).read()
    return collect_sorted_rows(
        facts.drop("file_name", "file_id", "line_id", "season_id")
    )


def test_load_populates_tables_and_reload_only_appends_facts(store, files):
    assert load(store, files) == {
        "qualifying_results": LoadCounts(stored=1),
        "race_results": LoadCounts(stored=5, rejected=1),
        "tracks": LoadCounts(stored=1),
        "drivers": LoadCounts(stored=3),
        "constructors": LoadCounts(stored=3, rejected=1, ignored=1),
    }
    assert read_race_facts(store) == RACE_FACTS
    dimensions = collect_sorted_rows(store.dimensions())
    assert [row[1:3] for row in dimensions if row[0] == "constructor"] == [
        ("BLU", "Blue"),
        ("GRN", "Green"),
        ("RED", "Red Works"),
    ]

    assert load(store, files)["constructors"] == LoadCounts(
        stored=0, rejected=1, ignored=4
    )
    assert read_race_facts(store) == RACE_FACTS + [
        (row[0] + 5, *row[1:]) for row in RACE_FACTS
    ]
    assert collect_sorted_rows(store.dimensions()) == dimensions
    quarantine = (
        store.table(REJECTED_LINES).read().select("reason", "driver", "starting_grid")
    )
    assert collect_sorted_rows(quarantine) == [("bad_starting_grid", "Zed", "PL")]


def test_replace_year_does_not_reuse_deleted_ids(store, files):
    load(store, files)
    replace_year(
        store, SeasonFiles(files.qualifying, files.race.limit(0), files.codes), 2031
    )
    assert read_race_facts(store) == RACE_FACTS[:4]
    replace_year(store, files, 2031)
    assert read_race_facts(store) == [*RACE_FACTS[:4], (6, *RACE_FACTS[4][1:])]


def test_missing_file_raises_unless_skipped(spark, folder):
    expected = ["Formula1_2030_race.csv", "Formula1_2029_race.csv"]
    with pytest.raises(MissingFilesError, match="2029"):
        SeasonFiles.from_csv(spark, folder, expected)
    assert (
        SeasonFiles.from_csv(spark, folder, expected, skip_missing=True).race.count()
        == 6
    )


def test_failed_download_aborts_load_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, landed_files=[(1, 1, "race", None, "r.csv", 404, START, "")]
    )
    with pytest.raises(MissingFilesError):
        queries.load_season_files(
            spark, data_dir, str(tmp_path / "store"), skip_missing=False
        )
    assert not (tmp_path / "store").exists()


def test_code_lookups_are_scoped_to_season_partition(spark, tmp_path):
    file_contents = {}
    for season, code in ((1, "ONE"), (2, "TWO")):
        file_contents[f"season_id={season}/race.csv"] = "Driver\nAda"
        file_contents[f"season_id={season}/codes_drivers.csv"] = (
            f"Unique Code,Driver Name\n{code},Ada"
        )
    facts = SeasonFiles.from_csv(spark, write_files(tmp_path, file_contents)).facts()
    assert collect_sorted_rows(facts.select("season_id", "driver_code")) == [
        (1, "ONE"),
        (2, "TWO"),
    ]


def test_reports_run_on_season_files(files):
    standings = compute_driver_points(as_archive(files))
    assert collect_sorted_rows(standings) == [
        ("Ada", "Red Works", 25),
        ("Bo", "Blue", 25),
    ]


def test_reconciliation_fails_on_missing_rows(spark, store, awkward_dir):
    lines = [
        read_input(spark, awkward_dir, name)
        for name in ("qualifying_lines", "race_lines")
    ]
    with pytest.raises(PySparkException, match="unaccounted for"):
        reconcile_load_counts(
            store, *lines, SeasonFiles.read(spark, awkward_dir).codes
        ).collect()


def test_resume_completes_partially_written_load(spark, store, awkward_dir):
    files = SeasonFiles.read(spark, awkward_dir)
    expected = run_sql(awkward_dir, sql.LOADED_FACTS).drop_columns("id")

    resume.resume_load(store, files, share=0.3)
    assert 0 < store.facts().count() < expected.num_rows
    first_batch = set(collect_sorted_rows(store.facts()))

    # Simulate a crash: record the next batch, but write only every third race fact.
    resume.start_batch(store, files, share=1.0)
    lines = files.lines(RACE_RESULTS).accepted
    pending_df = lines.join(store.table(RACE_RESULTS).read(), "line_id", "left_anti")
    numbered_df = with_ids(pending_df, store.last_id(RACE_RESULTS))
    store.table(RACE_RESULTS).append(
        files.coded(numbered_df.filter(col("id") % 3 == 0))
    )

    resume.resume_load(store, files)
    facts = collect_sorted_rows(store.facts())
    assert first_batch <= set(facts)
    assert_same_table(store.facts().select(expected.column_names).toArrow(), expected)
    assert len({row[:2] for row in facts}) == len(facts)
    by_file = collect_sorted_rows(
        store.facts().select("fact_table", "season_id", "file_name", "line_id", "id")
    )
    assert all(
        prev[4] < curr[4]
        for prev, curr in zip(by_file, by_file[1:])
        if prev[:3] == curr[:3]
    )

    resume.resume_load(store, files)
    assert collect_sorted_rows(store.facts()) == facts


def test_merge_versions_inserts_updates_soft_deletes_and_restores(spark, tmp_path):
    file_versions = ["A,1,Ada\nA,2,Bo", "A,1,Bo\nA,2,Cy", "A,1,Bo\nA,2,Cy\nA,1,Ada"]
    landed_files = [
        (
            file_id,
            1,
            "race",
            None,
            "race.csv",
            200,
            START,
            f"Track,Position,Driver\n{rows}",
        )
        for file_id, rows in enumerate(file_versions, 1)
    ]
    downloads = read_input(
        spark, write_tables(tmp_path, landed_files=landed_files), "landed_files"
    )
    table = VersionedTable(spark, str(tmp_path), corrections.CLASSIFICATIONS)

    merge_counts = [
        corrections.merge_versions(
            table, downloads.filter(col("file_id") <= max_file_id)
        )
        for max_file_id in (1, 2, 3, 3)
    ]
    assert [
        (counts.inserted, counts.updated, counts.withdrawn) for counts in merge_counts
    ] == [
        (2, 0, 0),
        (1, 1, 1),
        (0, 1, 0),
        (0, 0, 0),
    ]
    assert collect_sorted_rows(
        table.read().drop("season_id", "track", "team", "edition")
    ) == [
        ("Ada", "1", 1, 3, 0, False),
        ("Bo", "1", 1, 3, 1, False),
        ("Cy", "2", 2, 3, 0, False),
    ]


def test_resumed_load_writes_each_fact_exactly_once(spark, awkward_dir):
    facts = queries.resume_season_load(spark, awkward_dir).toArrow()
    expected = run_sql(awkward_dir, sql.LOADED_FACTS)
    assert_same_table(facts.drop_columns("id"), expected.drop_columns("id"))
    assert len({(row["fact_table"], row["id"]) for row in facts.to_pylist()}) == len(
        facts
    )


def test_small_lookups_are_broadcast_when_driver_lookup_is_large(
    spark, files, tmp_path, capsys
):
    drivers = spark.range(400_000).selectExpr(
        "id line_id",
        "'driver' kind",
        "sha2(string(id), 256) name",
        "md5(string(id)) code",
    )
    drivers.unionByName(files.codes.select(drivers.columns)).write.parquet(
        f"{tmp_path}/codes"
    )
    with_codes(files.race, spark.read.parquet(f"{tmp_path}/codes")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)


def test_backfill_updates_only_unknown_codes_and_is_idempotent(spark, store, files):
    load(store, files)
    dimensions = collect_sorted_rows(store.dimensions())
    aliases = [
        ("constructor", "red racing", "RED"),
        ("driver", "Zed", "Z"),
        ("driver", "Ada", "X"),
    ]
    for _ in range(2):
        report = backfill(
            store, files, spark.createDataFrame(aliases, ["kind", "name", "code"])
        )
        assert read_race_facts(store) == [
            RACE_FACTS[0],
            (2, 2030, "ALPHAX", "BO03", "RED", "2", 1),
            RACE_FACTS[2],
            (4, 2030, "UNKNOWN", "Z", "BLU", "DQ", None),
            RACE_FACTS[4],
        ]
        assert collect_sorted_rows(
            report.filter("fact_table = 'race_results'").drop("fact_table")
        ) == [
            ("constructor", 1, 0),
            ("driver", 1, 0),
            ("track", 0, 1),
        ]
    assert collect_sorted_rows(store.dimensions()) == dimensions
    assert [path.name[:9] for path in Path(store.root).glob("*/_replaced/*")] == [
        "year=2030"
    ]


def test_backfill_applies_suggestions_within_edit_distance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    close_matches = (
        suggest_name_codes(spark, data_dir).filter("distance <= 1").collect()
    )
    aliases = {(row.kind, row.name): row.suggested_code for row in close_matches}
    facts = queries.backfill_unknown_codes(spark, data_dir)
    expected = []
    for line in run_sql(data_dir, sql.CODED_LINES).to_pylist():
        new_codes = {
            f"{kind}_code": aliases[kind, line[name_column]]
            for kind, name_column in NAME_COLUMNS.items()
            if line[f"{kind}_code"] == "UNKNOWN"
            and (kind, line[name_column]) in aliases
        }
        line |= new_codes | {
            "mended": len(new_codes),
            "starting_grid": line["grid_slot"],
        }
        expected.append(tuple(line[column] for column in facts.columns))
    assert collect_sorted_rows(facts) == sorted(expected) and any(
        row[-1] for row in expected
    )
