"""Downloads: one row per attempt to fetch a file or a feed response, with its raw body."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_substr,
    substring_index,
    when,
)

from lapledger.filesystem import FileSystem
from lapledger.functions.cells import extract_file_year
from lapledger.operators.ordered import row_number, ordered_scan
from lapledger.sources.tables import read_for_decoding

CODE_KINDS = ("driver_codes", "constructor_codes", "track_codes")
RESULT_KINDS = ("qualifying", "race")
FEED_KINDS = ("drivers", "meetings", "sessions", "position")
REQUEST_KEY_COLUMNS = ("season_id", "kind", "request_key")

# Patterns that classify a file by its lowercased name. The first match takes precedence.
_FILE_KIND_PATTERNS = {
    "driver_codes": r"codes.*drivers.*\.csv\z",
    "constructor_codes": r"codes.*constructors.*\.csv\z",
    "track_codes": r"codes.*tracks.*\.csv\z",
    "qualifying": r"qualifying.*\.csv\z",
    "race": r"race.*\.csv\z",
    **{kind: rf"\A{kind}(_.*)?\.json\z" for kind in FEED_KINDS},
}


def is_successful() -> Column:
    """Check whether a download has status 200. Timeouts have a null status and count as failed."""
    return col("status").eqNullSafe(200)


def filter_successful_downloads(
    downloads: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return the successful downloads of the given kinds."""
    return downloads.filter(col("kind").isin(*kinds) & is_successful())


def latest(
    downloads: DataFrame, keys: Sequence[str] = REQUEST_KEY_COLUMNS
) -> DataFrame:
    """Return the latest download per request, selected by `file_id` without reading `body`."""
    latest_ids = downloads.groupBy(*keys).agg(F.max("file_id").alias("file_id"))
    return downloads.join(latest_ids.select("file_id"), "file_id", "left_semi")


def find_failed_requests(
    downloads: DataFrame, keys: Sequence[str] = REQUEST_KEY_COLUMNS
) -> DataFrame:
    """Return the requests for which every attempt failed."""
    request_status = downloads.groupBy(*keys).agg(
        bool_or(is_successful()).alias("fetched")
    )
    return request_status.filter(~col("fetched")).select(*keys)


def has_download_table(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` contains a `landed_files` table rather than just raw files."""
    return FileSystem(spark, folder).exists(f"{folder}/landed_files.parquet")


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `landed_files` table in `folder`, falling back to the folder's raw files."""
    if has_download_table(spark, folder):
        return read_for_decoding(spark, folder, "landed_files", col("file_id"))
    return read_folder(spark, folder)


def has_season_folders(spark: SparkSession, folder: str) -> bool:
    """Check whether `folder` is partitioned into `season_id=<n>` subfolders."""
    return any(
        name.startswith("season_id=")
        for name in FileSystem(spark, folder).names(folder)
    )


def read_folder(
    spark: SparkSession, folder: str, expected_paths: Sequence[str] = ()
) -> DataFrame:
    """Read a folder of CSV and JSON files as downloads, assigning `file_id` in path order.

    The season comes from the enclosing `season_id=<n>` folder, falling back to the year in the file
    name and then to 0. The request key is extracted from `sessions_<key>.json` and
    `position_<key>.json`. Missing `expected_paths`, relative to `folder`, become failed downloads.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select(
            "path",
            lit(200).alias("status"),
            col("modificationTime").alias("fetched_at"),
            col("content").cast("string").alias("body"),
        )
    )
    fs = FileSystem(spark, folder)
    missing_paths = [
        path for name in expected_paths if not fs.exists(path := f"{folder}/{name}")
    ]
    if missing_paths:
        failures = spark.range(1).select(explode(lit(missing_paths)).alias("path"))
        files = files.unionByName(failures, allowMissingColumns=True)

    name = substring_index("path", "/", -1)
    kinds = [
        when(lower(name).rlike(pattern), kind)
        for kind, pattern in _FILE_KIND_PATTERNS.items()
    ]
    season = regexp_extract("path", r"/season_id=([0-9]+)/", 1).try_cast("long")
    return (
        ordered_scan(files, [], ["path"], file_id=row_number())
        .select(
            "file_id",
            coalesce(season, extract_file_year(name), lit(0)).alias("season_id"),
            coalesce(*kinds).alias("kind"),
            regexp_substr(
                name, lit(r"(?<=\Asessions_|\Aposition_).+(?=\.json\z)")
            ).alias("request_key"),
            name.alias("file_name"),
            "status",
            "fetched_at",
            "body",
        )
        .filter(col("kind").isNotNull())
    )
