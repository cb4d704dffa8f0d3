"""Season jobs that run on a data directory.

Each job writes under `output_dir`, by default a new directory in the shared workspace, and returns
the output read back from there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapledger.functions.cells import extract_file_year
from lapledger.plans.feeds.records import Feeds
from lapledger.plans.quality.queries import suggest_name_codes
from lapledger.plans.seasons import corrections, load
from lapledger.plans.seasons.accounting import reconcile_load_counts
from lapledger.plans.seasons.backfill import backfill, with_backfilled_count
from lapledger.plans.seasons.codes import get_code_pairs_by_file
from lapledger.plans.seasons.files import SeasonFiles, read_lines, validate_lines
from lapledger.plans.seasons.gaps import fact_source, fill_gaps
from lapledger.plans.seasons.resume import resume_load
from lapledger.plans.seasons.store import SeasonStore
from lapledger.runtime import new_run_path, run_concurrently, stage
from lapledger.schemas import RACE_RESULTS
from lapledger.sinks.versioned import VersionedTable
from lapledger.sources.csv_files import (
    RESULT_HEADERS,
    parse_code_rows,
    parse_result_rows,
)
from lapledger.sources.downloads import read_downloads
from lapledger.sources.tables import read_input


def _open_store(spark: SparkSession, output_dir: str | None) -> SeasonStore:
    store = SeasonStore(spark, output_dir or new_run_path(spark, "seasons"))
    store.create()
    return store


def _read_stored_facts(
    store: SeasonStore, lineage_column: str = "line_id"
) -> DataFrame:
    return store.facts().drop(*({"file_name", "file_id", "line_id"} - {lineage_column}))


def load_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load result lines and code lines into two coded fact tables and three dimensions."""
    store = _open_store(spark, output_dir)
    load.load(store, SeasonFiles.read(spark, data_dir))
    return _read_stored_facts(store)


def load_season_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skip_missing: bool = True,
) -> DataFrame:
    """Load raw CSV downloads, or a directory of CSV files, into the fact tables and dimensions.

    If `skip_missing` is False, a missing file fails the load before anything is written.
    """
    files = SeasonFiles.from_csv(spark, data_dir, skip_missing=skip_missing)
    store = _open_store(spark, output_dir)
    load.load(store, files)
    return _read_stored_facts(store, "file_id")


def load_code_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the driver, constructor and track dimensions, keeping the first name for each code."""
    store = _open_store(spark, output_dir)
    load.load_dimensions(store, read_lines(spark, data_dir, "code_lines"))
    return store.dimensions().drop("file_id")


def insert_new_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dimensions, then insert new codes from downloads without updating existing rows."""
    store = _open_store(spark, output_dir)
    _, downloaded_codes = run_concurrently(
        spark,
        partial(load.load_dimensions, store, read_lines(spark, data_dir, "code_lines")),
        lambda: stage(parse_code_rows(read_downloads(spark, data_dir))),
    )
    load.load_dimensions(store, downloaded_codes)
    return store.dimensions()


def rerun_season_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the same input twice: facts are appended with new ids, dimensions are unchanged."""
    output_dir = output_dir or new_run_path(spark, "seasons")
    load_seasons(spark, data_dir, output_dir)
    return load_seasons(spark, data_dir, output_dir)


def replace_loaded_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Run a full load, then overwrite the facts for one year, by default the latest."""
    store = _open_store(spark, output_dir)
    files = SeasonFiles.read(spark, data_dir)
    load.load(store, files)
    if year is None:
        (year,) = store.facts().agg(F.max("year")).first()
    if year is not None:
        load.replace_year(store, files, year)
    return _read_stored_facts(store)


def resume_season_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load in two runs: the first stops after about half the files, the second loads the rest."""
    output_dir = output_dir or new_run_path(spark, "seasons")
    for share in (0.5, 1.0):
        resume_load(
            SeasonStore(spark, output_dir), SeasonFiles.read(spark, data_dir), share
        )
    return _read_stored_facts(SeasonStore(spark, output_dir))


def backfill_unknown_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_distance: int = 1,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Load the seasons, then backfill UNKNOWN codes in place using aliases for unmatched names.

    If `aliases` is not provided, use the code of the closest listed name within an edit distance
    of `max_distance`. The `mended` column counts the codes updated in each fact row.
    """
    store = _open_store(spark, output_dir)
    files = SeasonFiles.read(spark, data_dir)
    load.load(store, files)
    if aliases is None:
        fuzzy_matches = suggest_name_codes(spark, data_dir).filter(
            col("distance") <= max_distance
        )
        aliases = fuzzy_matches.withColumnRenamed("suggested_code", "code")
    backfill(store, files, aliases)
    return with_backfilled_count(store, _read_stored_facts(store))


def fill_results_from_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the seasons, then append feed results for meetings missing from the files.

    The `source` column indicates whether a fact came from the files or the feeds.
    """
    store = _open_store(spark, output_dir)
    files = SeasonFiles.read(spark, data_dir)
    load.load(store, files)
    fill_gaps(store, Feeds.read(spark, data_dir), files.codes)
    return _read_stored_facts(store).withColumn("source", fact_source())


def merge_season_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each season's first race file, then merge in its corrected versions."""
    root = output_dir or new_run_path(spark, "corrections")
    table = VersionedTable(spark, root, corrections.CLASSIFICATIONS)
    downloads = read_downloads(spark, data_dir)
    corrections.merge_versions(table, corrections.get_first_versions(downloads))
    corrections.merge_versions(table, downloads)
    return table.read().drop("edition")


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the race lines and code lines that fail validation, with the rejection reason."""
    store = _open_store(spark, output_dir)
    lines = validate_lines(read_lines(spark, data_dir, "race_lines"), RACE_RESULTS)
    pairs = get_code_pairs_by_file(read_lines(spark, data_dir, "code_lines"))
    run_concurrently(
        spark,
        partial(load.quarantine_lines, store, lines.rejected),
        partial(load.quarantine_pairs, store, pairs),
    )
    return store.rejections().drop("source")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into empty tables and reconcile row counts per table and source file."""
    store = _open_store(spark, None)
    files = SeasonFiles.read(spark, data_dir)
    load.load(store, files)
    return reconcile_load_counts(
        store,
        read_input(spark, data_dir, "qualifying_lines"),
        read_input(spark, data_dir, "race_lines"),
        files.codes,
    )


def scan_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all result files, downloaded or in a directory, into one table with file id and year."""
    return parse_result_rows(read_downloads(spark, data_dir)).select(
        "file_id",
        col("line_id").alias("row_no"),
        "kind",
        extract_file_year("file_name").alias("year"),
        *RESULT_HEADERS,
    )
