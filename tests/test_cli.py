"""End-to-end CLI tests, from input files to reports."""

import pytest

from lapledger.cli import main
from lapledger.plans.seasons.store import SeasonStore
from tests.compare import collect_sorted_rows
from tests.examples import FILES, RESPONSES
from tests.tables import write_files


def test_csv_load_with_resume_is_idempotent(spark, tmp_path):
    source = write_files(tmp_path / "csv", FILES)
    store = str(tmp_path / "store")
    for _ in range(2):
        main(["load", source, store, "--resume"])
    assert SeasonStore(spark, store).facts().count() == 6


def test_backfill_applies_alias_file_to_existing_store(spark, tmp_path):
    source = write_files(tmp_path / "csv", FILES)
    store = str(tmp_path / "store")
    write_files(tmp_path, {"aliases.csv": "name,kind,code\nOmega,track,OMEGAX\n"})
    main(["load", source, store])
    main(["backfill", source, store, f"{tmp_path}/aliases.csv"])
    track_counts = SeasonStore(spark, store).facts().groupBy("track_code").count()
    assert collect_sorted_rows(track_counts) == [("ALPHAX", 5), ("OMEGAX", 1)]


def test_build_and_report_produce_standings_from_responses(spark, tmp_path):
    store = str(tmp_path / "store")
    output = str(tmp_path / "reports")
    main(["build", write_files(tmp_path / "json", RESPONSES), store])
    main(["report", store, output, "--scale", "3", "1"])
    standings = spark.read.parquet(f"{output}/constructor_standings")
    assert collect_sorted_rows(standings) == [("Blue", 7), ("Red", 1)]


def test_report_exits_without_output_when_store_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        main(["report", str(tmp_path / "absent"), str(tmp_path / "reports")])
    assert not (tmp_path / "reports").exists()


def test_sql_command_exposes_tables_and_list_entries(spark, tmp_path, capsys):
    winners_sql = """SELECT concat_ws('+', sort_array(collect_list(driver_name)))
    FROM race_entries JOIN drivers USING (season_id, driver_id) WHERE position = 1"""
    main(["sql", write_files(tmp_path, FILES), winners_sql, "--input", "csv"])
    assert "Ada+Bo" in capsys.readouterr().out


def test_query_command_accepts_parameters(spark, data_root, tmp_path):
    output = str(tmp_path / "gains")
    main(
        [
            "query",
            "top_gainers",
            f"{data_root}/sf0.001",
            "--set",
            "count=3",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 3


def test_list_command_prints_query_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["driver_standings"] == "Championship points per driver and team."
    )
