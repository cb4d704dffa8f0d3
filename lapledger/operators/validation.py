"""Validate rows against a table's constraints before writing.

Parquet does not enforce types on string input, not-null constraints or unique keys, and a database
fails the whole batch on one invalid row. Invalid rows are therefore rejected first, with a reason.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json, when

from lapledger.functions.cells import parse_integer
from lapledger.operators.keyed import union_with_label
from lapledger.schemas import TableSpec

_INTEGER_TYPES = ("int", "bigint")


class ValidationResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def validate_rows(df: DataFrame, checks: Mapping[str, Column]) -> ValidationResult:
    """Split `df` into accepted and rejected rows.

    `checks` maps each rejection reason to a condition that is true for invalid rows. A rejected
    row gets the `reason` of the first check it fails.
    """
    reasons = [when(condition, reason) for reason, condition in checks.items()]
    reason = coalesce(*reasons, lit(None).cast("string"))
    return ValidationResult(
        accepted=df.filter(reason.isNull()),
        rejected=df.filter(reason.isNotNull()).withColumn("reason", reason),
    )


def build_column_casts(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build a cast for each column whose type differs from the schema. Failed casts yield null."""
    return {
        column: (
            parse_integer(column, target_type)
            if source_type == "string" and target_type in _INTEGER_TYPES
            else col(column).try_cast(target_type)
        )
        for column, source_type in df.dtypes
        if (target_type := spec.types.get(column, source_type)) != source_type
    }


def build_type_checks(df: DataFrame, spec: TableSpec) -> dict[str, Column]:
    """Build `bad_<column>` checks for values that cannot be cast to the target type."""
    return {
        f"bad_{column}": col(column).isNotNull() & converted.isNull()
        for column, converted in build_column_casts(df, spec).items()
    }


def build_null_checks(spec: TableSpec) -> dict[str, Column]:
    """Build `null_<column>` checks for nulls in required columns."""
    return {f"null_{column}": col(column).isNull() for column in spec.required}


def validate_for_table(
    df: DataFrame, spec: TableSpec, extra_checks: Mapping[str, Column] | None = None
) -> ValidationResult:
    """Enforce not-null and unique key constraints. All rows with a duplicate key are rejected."""
    duplicate_keys = (
        df.groupBy(*spec.key).agg(count("*").alias("_copies")).filter("_copies > 1")
    )
    checks = {
        **build_null_checks(spec),
        **(extra_checks or {}),
        "repeated_key": col("_copies") > 1,
    }
    result = validate_rows(df.join(duplicate_keys, list(spec.key), "left"), checks)
    return ValidationResult(*(part.drop("_copies") for part in result))


def union_rejected_rows(
    rejected: Mapping[str, DataFrame], *passthrough_columns: str
) -> DataFrame:
    """Union the rejected rows of several tables, serializing each row as a JSON `record`."""

    def to_json_records(df: DataFrame) -> DataFrame:
        payload = struct(*df.drop("reason", "detail").columns)
        record = to_json(payload, {"ignoreNullFields": "false"})
        return df.select(*passthrough_columns, "reason", record.alias("record"))

    return union_with_label(
        "table_name", {name: to_json_records(df) for name, df in rejected.items()}
    )
