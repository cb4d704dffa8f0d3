"""Command-line interface. See `python -m lapledger --help`."""

import argparse
import importlib
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lapledger.filesystem import FileSystem
from lapledger.functions.scoring import PODIUM_PLACES, POINTS_SCALE
from lapledger.plans.archive import Archive
from lapledger.plans.feeds.delivery import deliver_archive
from lapledger.plans.feeds.records import Feeds
from lapledger.plans.feeds.store import ArchiveStore, build_and_store, seasons_of
from lapledger.plans.reports.gains import DEFAULT_TRACK, TOP_COUNT
from lapledger.plans.reports.publish import build_all_reports, write_reports
from lapledger.plans.results.bridge import as_archive
from lapledger.plans.seasons.backfill import backfill
from lapledger.plans.seasons.delivery import deliver, delivery_receipt, synchronize
from lapledger.plans.seasons.files import SeasonFiles, read_lines
from lapledger.plans.seasons.gaps import fill_gaps
from lapledger.plans.seasons.load import load, replace_year
from lapledger.plans.seasons.mirror import DatabaseMirror
from lapledger.plans.seasons.resume import resume_load
from lapledger.plans.seasons.store import SeasonStore
from lapledger.runtime import new_run_path
from lapledger.session import build_session
from lapledger.sinks.database import Database
from lapledger.sources.downloads import read_downloads
from lapledger.streaming import ingest, live, monitors

PASSWORD_ENV_VAR = "LAPLEDGER_DATABASE_PASSWORD"

_QUERY_MODULES = (
    "plans.seasons.queries",
    "plans.feeds.queries",
    "plans.reports.queries",
    "plans.results.queries",
    "plans.championship.queries",
    "plans.timeline.queries",
    "plans.quality.queries",
    "plans.ratings.queries",
    "plans.estimates.queries",
    "streaming.queries",
    "plans.steps.loading",
    "plans.steps.building",
    "plans.steps.reporting",
)

STREAM_JOBS = {
    "race-lines": ingest.RaceLineIngest,
    "responses": ingest.ResponseIngest,
    "clean-updates": ingest.CleanUpdateIngest,
    "positions": live.LivePositions,
    "places-gained": live.LivePlacesGained,
    "standings": live.LiveStandings,
    "update-rates": monitors.UpdateRateMonitor,
    "bursts": monitors.FeedBurstMonitor,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions by name. Each takes a SparkSession and a data directory."""
    modules = [importlib.import_module(f"lapledger.{name}") for name in _QUERY_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and inspect.getmodule(member) is module
        if not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    # A missing store reads as empty, so fail fast or a mistyped path would go unnoticed.
    if "source" in options and not FileSystem(spark, options.source).exists(
        options.source
    ):
        raise SystemExit(f"lapledger: {options.source} does not exist")
    options.run(spark, options)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.resume and options.replace_year is not None:
        raise SystemExit("lapledger: --resume and --replace-year exclude each other")
    if options.input == "tables":
        files = SeasonFiles.read(spark, options.source)
    else:
        files = SeasonFiles.from_csv(
            spark, options.source, options.expect, options.skip_missing
        )
    store = SeasonStore(spark, options.store)
    if options.replace_year is not None:
        replace_year(store, files, options.replace_year)
    elif options.resume:
        resume_load(store, files)
    else:
        load(store, files)


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    read_files = SeasonFiles.read if options.input == "tables" else SeasonFiles.from_csv
    aliases = spark.read.csv(options.aliases, header=True, escape='"')
    backfill(
        SeasonStore(spark, options.store), read_files(spark, options.source), aliases
    ).show()


def _run_fill(spark: SparkSession, options: argparse.Namespace) -> None:
    codes = read_lines(spark, options.source, "code_lines")
    fill_gaps(
        SeasonStore(spark, options.store), Feeds.read(spark, options.source), codes
    ).show()


def _open_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {
        name: value for name, value in credentials.items() if value is not None
    }
    return Database(spark, options.url, properties, options.connections)


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    counts = DatabaseMirror(spark, options.store).refresh(
        _open_database(spark, options)
    )
    if mismatched := [
        name for name, count in counts.items() if count.stored != count.in_database
    ]:
        raise SystemExit(
            f"lapledger: row counts differ from the database's: {' '.join(mismatched)}"
        )


def _run_deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    database = _open_database(spark, options)
    deliver(SeasonStore(spark, options.source), database)
    delivery_receipt(database).show(truncate=False)


def _run_sync(spark: SparkSession, options: argparse.Namespace) -> None:
    store = SeasonStore(spark, options.source)
    database = _open_database(spark, options)
    synchronize(store, database, options.dry_run).sort("table_name", "action").show()


def _run_deliver_archive(spark: SparkSession, options: argparse.Namespace) -> None:
    store = ArchiveStore(spark, options.source)
    database = _open_database(spark, options)
    deliver_archive(store, database, options.recheck).sort(
        "table_name", "action"
    ).show()


def _run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.input == "tables":
        feeds = Feeds.read(spark, options.source)
    else:
        feeds = Feeds.from_downloads(read_downloads(spark, options.source))
    feeds = feeds.for_season(options.season)
    archive = build_and_store(
        feeds, new_run_path(spark, "build"), options.exact_session_names
    )
    ArchiveStore(spark, options.store).publish(archive, seasons_of(feeds))


def _run_editions(spark: SparkSession, options: argparse.Namespace) -> None:
    editions = ArchiveStore(spark, options.source).editions
    if options.restore is not None:
        editions.restore(options.restore)
    for edition, created_at, action in editions.history():
        print(f"{edition:6} {created_at} {action}")


def _run_revisions(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        ArchiveStore(spark, options.source).revisions(options.since, options.until),
        options,
    )


def _open_archive(spark: SparkSession, options: argparse.Namespace) -> Archive:
    if options.input == "store":
        return ArchiveStore(spark, options.source).read(options.edition)
    if options.edition is not None:
        raise SystemExit("lapledger: only an archive store has editions")
    if options.input == "tables":
        return Archive.read(spark, options.source)
    return as_archive(SeasonFiles.from_csv(spark, options.source))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _open_archive(spark, options).create_views()
    spark.sql(options.statement).show(options.rows, truncate=40)


def _run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    reports = build_all_reports(
        _open_archive(spark, options).for_year(options.year),
        track=options.track,
        top_count=options.top,
        podium_places=options.podium,
        scale=options.scale,
    )
    write_reports(spark, reports, options.output).show(truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.job].open(spark, options.store, options.data)
    job.start(options.source, options.once, options.files_per_batch).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        discover_queries()[options.name](spark, options.source, **dict(options.set)),
        options,
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=40)


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapledger", description="Motor-racing results on Spark"
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add = add_command(
        "load", _run_load, "load season files into fact tables and dimensions"
    )
    add("source", help="folder of CSV files, or a data folder")
    add("store", help="folder of the stored tables")
    add(
        "--input",
        choices=["csv", "tables"],
        default="csv",
        help="raw CSV, or the line tables",
    )
    add(
        "--expect",
        nargs="+",
        default=[],
        metavar="FILE",
        help="files that must be in the folder",
    )
    add(
        "--skip-missing",
        action="store_true",
        help="go on without files that never arrived",
    )
    add(
        "--resume",
        action="store_true",
        help="load only files that no earlier --resume finished",
    )
    add(
        "--replace-year",
        type=int,
        metavar="YEAR",
        help="reload one year in place of its facts",
    )

    add = add_command(
        "backfill", _run_backfill, "mend the UNKNOWN codes of loaded facts from aliases"
    )
    add(
        "source",
        help="what the facts were loaded from: folder of CSV files, or a data folder",
    )
    add("store", help="folder of the stored tables")
    add("aliases", help="CSV file with the columns kind, name and code")
    add(
        "--input",
        choices=["csv", "tables"],
        default="csv",
        help="raw CSV, or the line tables",
    )

    add = add_command(
        "fill", _run_fill, "append the feeds' results for meetings that the facts lack"
    )
    add("source", help="data folder with the feed tables and the code lines")
    add("store", help="folder of the stored tables")

    def add_database_args(add: Callable[..., object]) -> None:
        add("url", help="JDBC address")
        add(
            "--user",
            help=f"database user; the password is read from ${PASSWORD_ENV_VAR}",
        )
        add("--connections", type=int, default=8, help="connections per table")

    add = add_command(
        "deliver", _run_deliver, "copy loaded tables to a relational database"
    )
    add("source", help="folder of the stored tables")
    add_database_args(add)

    add = add_command(
        "sync",
        _run_sync,
        "deliver, and also update mended facts and delete replaced ones",
    )
    add("source", help="folder of the stored tables")
    add_database_args(add)
    add("--dry-run", action="store_true", help="count the changes without making them")

    add = add_command(
        "deliver-archive",
        _run_deliver_archive,
        "bring a database up to an archive store",
    )
    add("source", help="folder of the archive store")
    add_database_args(add)
    add(
        "--recheck",
        action="store_true",
        help="also compare the seasons that have not changed",
    )

    add = add_command(
        "import", _run_import, "bring a stored copy of a relational database up to date"
    )
    add_database_args(add)
    add("store", help="folder of the copy")

    add = add_command(
        "build",
        _run_build,
        "build seasons from feeds and publish them to an archive store",
    )
    add("source", help="folder of JSON responses, or a data folder")
    add("store", help="folder of the archive store")
    add(
        "--input",
        choices=["json", "tables"],
        default="json",
        help="raw JSON, or the feed tables",
    )
    add("--season", type=int, help="build only this season id")
    add(
        "--exact-session-names",
        action="store_true",
        help="never take a sprint for the main event",
    )

    add = add_command(
        "editions",
        _run_editions,
        "list the editions of an archive store, or go back to one",
    )
    add("source", help="folder of the archive store")
    add(
        "--restore", type=int, metavar="EDITION", help="make this edition current again"
    )

    def add_output_args(add: Callable[..., object]) -> None:
        add("--output", help="new folder to write the result to, as Parquet")
        add(
            "--rows",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )

    add = add_command(
        "revisions", _run_revisions, "show the results that differ between two editions"
    )
    add("source", help="folder of the archive store")
    add("since", type=int, help="the edition to compare with")
    add("--until", type=int, help="the edition to compare, if not the current one")
    add_output_args(add)

    add = add_command("report", _run_report, "write the eleven reports")
    add("source", help="archive store, data folder or folder of CSV files")
    add("output", help="folder that gets one subfolder per report")
    add(
        "--input",
        choices=["store", "tables", "csv"],
        default="store",
        help="what the source is",
    )
    add("--edition", type=int, help="read the store as it was in this edition")
    add("--year", type=int, help="only the meetings of this year")
    add(
        "--track", default=DEFAULT_TRACK, help="track to compare qualifying and race at"
    )
    add("--top", type=int, default=TOP_COUNT, help="number of largest gains")
    add(
        "--podium",
        type=int,
        default=PODIUM_PLACES,
        help="places that count as a podium",
    )
    add(
        "--scale",
        type=int,
        nargs="+",
        default=POINTS_SCALE,
        help="points from first place down",
    )

    add = add_command(
        "sql", _run_sql, "run Spark SQL on the archive's tables and list entries"
    )
    add("source", help="archive store, data folder or folder of CSV files")
    add("statement")
    add(
        "--input",
        choices=["store", "tables", "csv"],
        default="store",
        help="what the source is",
    )
    add("--edition", type=int, help="read the store as it was in this edition")
    add("--rows", type=int, default=20, help="rows to print")

    add = add_command(
        "stream", _run_stream, "keep a table current from an inbox of Parquet files"
    )
    add("job", choices=STREAM_JOBS)
    add("source", help="inbox: the folder in which new files arrive")
    add("store", help="folder of the job's tables and progress")
    add(
        "--data",
        default=".",
        help="data folder with the codes or feeds that the job looks up",
    )
    add(
        "--once",
        action="store_true",
        help="stop when the files that are there now are done",
    )
    add("--files-per-batch", type=int, help="largest number of files in one batch")

    add = add_command("query", _run_query, "run any named query on a data folder")
    add("name", choices=discover_queries(), metavar="name", help="see the list command")
    add("source", help="data folder")
    add(
        "--set",
        type=_parameter,
        nargs="+",
        default=[],
        metavar="NAME=VALUE",
        help="parameters",
    )
    add_output_args(add)

    add_command("list", None, "list the named queries")
    return parser
