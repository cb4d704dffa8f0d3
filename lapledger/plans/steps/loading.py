"""Season load steps that each run independently on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lapledger.functions.cells import extract_file_year, fill_unknown
from lapledger.operators.keyed import union_with_label
from lapledger.operators.validation import build_column_casts
from lapledger.plans.seasons import codes, load
from lapledger.plans.seasons.files import SeasonFiles, read_lines, validate_lines
from lapledger.plans.seasons.store import SeasonStore
from lapledger.runtime import new_run_path
from lapledger.schemas import QUALIFYING_RESULTS, RACE_RESULTS, TableSpec
from lapledger.sources.csv_files import parse_code_rows
from lapledger.sources.downloads import read_downloads
from lapledger.sources.tables import read_input


def code_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rows of every downloaded code file, resolving columns by header name."""
    return parse_code_rows(read_downloads(spark, data_dir))


def all_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the qualifying and race lines of all seasons, keeping duplicates."""
    kinds = ("qualifying", "race")
    return union_with_label(
        "kind", {kind: read_input(spark, data_dir, f"{kind}_lines") for kind in kinds}
    )


def file_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year that the load extracts from each file name."""
    file_names = all_result_lines(spark, data_dir).select("file_name").distinct()
    return file_names.withColumn("year", extract_file_year("file_name"))


def converted_grid_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race line's raw `starting_grid` and its integer cast for the fact table."""
    lines = read_input(spark, data_dir, "race_lines")
    grid_slot = build_column_casts(lines, RACE_RESULTS)["starting_grid"]
    return lines.select("line_id", "starting_grid", grid_slot.alias("grid_slot"))


def rejected_race_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full race lines that a load would reject, with the rejection reason."""
    return validate_lines(
        read_input(spark, data_dir, "race_lines"), RACE_RESULTS
    ).rejected


def last_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest code for each listed name, by line order."""
    return codes.get_latest_name_codes(read_input(spark, data_dir, "code_lines"))


def effective_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code assigned to facts for each listed name, or UNKNOWN if the code is blank."""
    return last_codes(spark, data_dir).select(
        "kind", "name", fill_unknown("code").alias("code")
    )


def dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first name listed for each code, as a load would store it."""
    pairs = codes.get_code_pairs_by_file(read_lines(spark, data_dir, "code_lines"))
    return codes.get_first_name_per_code(pairs).drop("file_id")


def looked_up_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted line's track, driver and team names with their resolved codes."""
    columns = (
        "track",
        "track_code",
        "driver",
        "driver_code",
        "team",
        "constructor_code",
    )
    return (
        SeasonFiles.read(spark, data_dir)
        .facts()
        .select("fact_table", "line_id", *columns)
    )


def _build_facts(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    files = SeasonFiles.read(spark, data_dir)
    columns = [
        column
        for column in spec.columns
        if column not in ("id", "file_name", "file_id")
    ]
    return files.coded(files.lines(spec).accepted).select(columns)


def qualifying_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying facts that a load would store."""
    return _build_facts(spark, data_dir, QUALIFYING_RESULTS)


def race_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race facts that a load would store."""
    return _build_facts(spark, data_dir, RACE_RESULTS)


def race_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id assigned to each accepted race line in an initial load."""
    lines = SeasonFiles.read(spark, data_dir).lines(RACE_RESULTS).accepted
    return load.with_ids(lines, last_id=0).select("line_id", "id")


def appended_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the facts to new tables; return the row count and id range per year partition."""
    store = SeasonStore(spark, new_run_path(spark, "facts"))
    load.load_facts(store, SeasonFiles.read(spark, data_dir))
    partitions = store.facts().groupBy("fact_table", "year")
    return partitions.agg(
        count("*").alias("facts"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def insert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new dimension tables and flag each name as stored, or ignored for a duplicate code."""
    store = SeasonStore(spark, new_run_path(spark, "dimensions"))
    lines = read_lines(spark, data_dir, "code_lines")
    load.load_dimensions(store, lines)
    stored = store.dimensions().withColumnRenamed("name", "stored_name")
    candidates = codes.validate_pairs(
        codes.get_code_pairs_by_file(lines)
    ).accepted.join(stored, ["kind", "code"])
    is_stored = (col("name") == col("stored_name")).alias("is_stored")
    return candidates.select("kind", "code", "name", is_stored)
