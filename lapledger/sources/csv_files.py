"""Parsers for result and code CSV files. Columns are matched by header name, in any order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    nullif,
    posexplode,
    substring_index,
    transform,
    when,
)

from lapledger.functions import csv_text
from lapledger.sources.downloads import (
    CODE_KINDS,
    RESULT_KINDS,
    filter_successful_downloads,
)

# Accepted header names for each result column, in order of preference.
RESULT_HEADERS = {
    "track": ("Track",),
    "position": ("Position",),
    "car_no": ("No",),
    "driver": ("Driver",),
    "team": ("Team",),
    "q1": ("Q1",),
    "q2": ("Q2",),
    "q3": ("Q3",),
    "starting_grid": ("Starting Grid",),
    "laps": ("Laps",),
    "time_retired": ("Time/Retired",),
    "points": ("Points",),
    "set_fastest_lap": ("Set Fastest Lap", "+1 Pt"),
    "fastest_lap_time": ("Fastest Lap Time", "Fastest Lap"),
}

# The headers of the three code files.
CODE_HEADER = "Unique Code"
NAME_HEADERS = {
    "driver": "Driver Name",
    "constructor": "Constructor Name",
    "track": "Track Name",
}


def csv_rows(
    files: DataFrame, headers: Mapping[str, Sequence[str | Column]]
) -> DataFrame:
    """Parse each file's `body` into rows with one string column per key of `headers`.

    Empty fields, missing trailing fields and missing columns become null. Blank rows are skipped,
    and `line_id` numbers the remaining rows from 1. Headers are resolved once per file.
    """
    metadata_columns = [column for column in files.columns if column != "body"]

    def find_index(header: Column, names: Sequence[str | Column]) -> Column:
        positions = [nullif(array_position(header, name), lit(0)) for name in names]
        return coalesce(*positions).cast("int") - 1

    records_df = files.select(
        *metadata_columns, csv_text.records("body").alias("records")
    )
    with_header_df = records_df.withColumn("header", csv_text.cells(get("records", 0)))
    indexed_df = with_header_df.select(
        *metadata_columns,
        "records",
        *[
            find_index(col("header"), names).alias(column)
            for column, names in headers.items()
        ],
    )
    data = transform(F.slice("records", 2, array_size("records")), csv_text.cells)
    lines = indexed_df.select(
        *metadata_columns, *headers, posexplode(data).alias("index", "cells")
    )
    return lines.select(
        *metadata_columns,
        (col("index") + 1).cast("long").alias("line_id"),
        *[
            nullif(get("cells", col(column)), lit("")).alias(column)
            for column in headers
        ],
    )


def parse_result_rows(
    downloads: DataFrame, kinds: Sequence[str] = RESULT_KINDS
) -> DataFrame:
    """Parse all successfully downloaded result files into rows."""
    files = filter_successful_downloads(downloads, kinds).select(
        "file_id", "season_id", "kind", "file_name", "body"
    )
    return csv_rows(files, RESULT_HEADERS)


def parse_code_rows(downloads: DataFrame) -> DataFrame:
    """Parse all successfully downloaded code files into rows with `kind`, `code` and `name`."""
    files = filter_successful_downloads(downloads, CODE_KINDS).select(
        "file_id", "season_id", substring_index("kind", "_", 1).alias("kind"), "body"
    )
    name_header = coalesce(
        *[when(col("kind") == kind, header) for kind, header in NAME_HEADERS.items()]
    )
    return csv_rows(files, {"code": [CODE_HEADER], "name": [name_header]})
