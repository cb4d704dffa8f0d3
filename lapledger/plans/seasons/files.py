"""Read the input of a season load from line tables, downloads or a folder of files."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lapledger.functions.cells import extract_file_year, is_blank
from lapledger.operators.keyed import union_with_label
from lapledger.operators.validation import (
    ValidationResult,
    build_column_casts,
    validate_rows,
    build_type_checks,
)
from lapledger.plans.seasons.codes import with_codes
from lapledger.runtime import run_concurrently, stage
from lapledger.schemas import (
    FACT_TABLES,
    NAME_COLUMNS,
    QUALIFYING_RAW_COLUMNS,
    QUALIFYING_RESULTS,
    RACE_RAW_COLUMNS,
    TableSpec,
)
from lapledger.sources import downloads as landed
from lapledger.sources.csv_files import parse_code_rows, parse_result_rows
from lapledger.sources.tables import read_input

logger = logging.getLogger(__name__)

_CSV_KINDS = (*landed.RESULT_KINDS, *landed.CODE_KINDS)


class MissingFilesError(FileNotFoundError):
    """Raised when files required by a load were never downloaded successfully."""


def read_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a line table. `file_id` is null because `line_id` is numbered across all files."""
    return read_input(spark, data_dir, table_name).withColumn(
        "file_id", lit(None).cast("long")
    )


def validate_lines(lines: DataFrame, spec: TableSpec) -> ValidationResult:
    """Cast lines to a fact table's schema, keeping the name columns; reject type mismatches."""
    accepted, rejected = validate_rows(lines, build_type_checks(lines, spec))
    typed = accepted.withColumns(
        {**build_column_casts(lines, spec), "year": extract_file_year("file_name")}
    )
    output_columns = {*spec.columns, *NAME_COLUMNS.values()}
    return ValidationResult(
        typed.select([name for name in typed.columns if name in output_columns]),
        rejected,
    )


@dataclass(frozen=True)
class SeasonFiles:
    """Non-blank result lines and code lines, whose order is given by `file_id`, then `line_id`.

    If `code_scope` is set, result lines only join to code lines that match on those columns.
    """

    qualifying: DataFrame
    race: DataFrame
    codes: DataFrame
    code_scope: tuple[str, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the qualifying, race and code line tables from a data directory."""
        return cls(
            read_lines(spark, data_dir, "qualifying_lines").filter(
                ~is_blank(QUALIFYING_RAW_COLUMNS)
            ),
            read_lines(spark, data_dir, "race_lines").filter(
                ~is_blank(RACE_RAW_COLUMNS)
            ),
            read_lines(spark, data_dir, "code_lines"),
        )

    @classmethod
    def from_downloads(cls, downloads: DataFrame, skip_missing: bool = False) -> Self:
        """Parse the latest successful download of each season file. Codes are scoped by season."""
        request_key = ("season_id", "kind")
        _check_complete(downloads, request_key, skip_missing)
        latest_downloads = landed.latest(
            landed.filter_successful_downloads(downloads, _CSV_KINDS), request_key
        )
        return cls._parse(latest_downloads, ("season_id",))

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        folder: str,
        expected_files: Sequence[str] = (),
        skip_missing: bool = False,
    ) -> Self:
        """Read the folder's downloads table if it has one, otherwise all its CSV files.

        Standalone code files apply to every year, unless the folder has a subfolder per season.
        """
        if landed.has_download_table(spark, folder):
            return cls.from_downloads(
                landed.read_downloads(spark, folder), skip_missing
            )
        files = landed.read_folder(spark, folder, expected_files)
        _check_complete(files, ("season_id", "file_name"), skip_missing)
        return cls._parse(
            files, ("season_id",) if landed.has_season_folders(spark, folder) else ()
        )

    @classmethod
    def _parse(cls, files: DataFrame, code_scope: tuple[str, ...]) -> Self:
        results, codes = run_concurrently(
            files.sparkSession,
            lambda: stage(parse_result_rows(files)),
            lambda: stage(parse_code_rows(files)),
        )
        qualifying, race = (
            results.filter(col("kind") == kind) for kind in landed.RESULT_KINDS
        )
        return cls(qualifying, race, codes, code_scope)

    def lines(self, spec: TableSpec) -> ValidationResult:
        """Return the accepted and rejected lines for one fact table."""
        return validate_lines(
            self.qualifying if spec == QUALIFYING_RESULTS else self.race, spec
        )

    def coded(self, lines: DataFrame) -> DataFrame:
        return with_codes(lines, self.codes, self.code_scope)

    def facts(self) -> DataFrame:
        """Return the rows a load would store in each `fact_table`, with names but without IDs."""
        tables = {spec.name: self.lines(spec).accepted for spec in FACT_TABLES}
        return self.coded(union_with_label("fact_table", tables))


def _check_complete(
    downloads: DataFrame, request_key: Sequence[str], skip_missing: bool
) -> None:
    missing = landed.find_failed_requests(
        downloads.filter(col("kind").isin(*_CSV_KINDS)), request_key
    )
    count, example = missing.agg(F.count("*"), F.min(struct(*request_key))).first()
    if not count:
        return
    message = f"{count} file(s) could not be fetched, such as {example.asDict()}"
    if not skip_missing:
        raise MissingFilesError(message)
    logger.warning("%s; loading the rest", message)
