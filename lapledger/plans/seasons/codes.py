"""Name-to-code and code-to-name lookups built from the code files.

Names are matched exactly. A code file is an alias table in which rebrands and known misspellings
share a code, and later lines override earlier ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, struct

from lapledger.functions.cells import fill_unknown
from lapledger.operators.joins import LookupTable
from lapledger.operators.keyed import first_row_per_key
from lapledger.operators.validation import ValidationResult, validate_rows
from lapledger.runtime import fits_broadcast
from lapledger.schemas import NAME_COLUMNS


def get_latest_name_codes(codes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the last line's `code` and `line_id` per kind and name, even if that code is null.

    `first_line` is where the name first appears. `scope` lists the columns that distinguish
    separate code files. Lines of unknown kinds are ignored.
    """
    known_kind_lines = codes.filter(col("kind").isin(*NAME_COLUMNS))
    return known_kind_lines.groupBy(*scope, "kind", "name").agg(
        max_by("code", "line_id").alias("code"),
        F.max("line_id").alias("line_id"),
        F.min("line_id").alias("first_line"),
    )


def with_codes(
    lines: DataFrame,
    codes: DataFrame,
    scope: Sequence[str] = (),
    kinds: Sequence[str] = tuple(NAME_COLUMNS),
) -> DataFrame:
    """Add `<kind>_code` columns for track, driver and constructor, defaulting to UNKNOWN.

    Each lookup has one row per name, so no line is dropped or duplicated.
    """
    latest_codes = get_latest_name_codes(codes, scope)
    coded = lines
    for kind in kinds:
        key_mapping = {NAME_COLUMNS[kind]: "name"}
        joined = join_by_kind(
            coded, latest_codes, kind, key_mapping, "code", scope, asked=lines
        )
        coded = joined.select(
            *coded.columns, fill_unknown("code").alias(f"{kind}_code")
        )
    return coded


def join_by_kind(
    df: DataFrame,
    lookup_df: DataFrame,
    kind: str,
    key_mapping: Mapping[str, str],
    value_column: str,
    scope: Sequence[str] = (),
    asked: DataFrame | None = None,
) -> DataFrame:
    """Left join `value_column` from `lookup_df` on `kind` and the one column pair in `key_mapping`.

    If the whole lookup is small enough, it is broadcast once for all kinds. Otherwise each kind is
    sized separately, so only a kind too large to broadcast needs a shuffle. Hot keys are detected
    in `asked`, if given, to avoid recomputing earlier joins.
    """
    ((left_column, right_column),) = key_mapping.items()
    if not fits_broadcast(lookup_df):
        lookup_df = lookup_df.filter(col("kind") == kind)
    keyed = lookup_df.select(
        *scope, _lookup_key(col("kind"), right_column).alias("key"), value_column
    )
    join_key = _lookup_key(lit(kind), left_column)
    lookup = LookupTable(
        keyed, [*scope, "key"], (asked or df).withColumn("key", join_key)
    )
    return lookup.join(df.withColumn("key", join_key), "left").drop("key")


def _lookup_key(kind: Column, name_column: str) -> Column:
    """Build the join key. A null name yields just the kind, so it matches only other null names."""
    return concat_ws(":", kind, name_column)


def get_code_pairs_by_file(codes: DataFrame) -> DataFrame:
    """Return each code file's name-code pairs, the candidate rows for the dimension tables."""
    return get_latest_name_codes(codes, ["file_id"])


def build_pair_checks() -> dict[str, Column]:
    return {"null_code": col("code").isNull(), "null_name": col("name").isNull()}


def validate_pairs(pairs: DataFrame) -> ValidationResult:
    """Reject pairs with a null code or name."""
    return validate_rows(pairs, build_pair_checks())


def get_first_name_per_code(pairs: DataFrame) -> DataFrame:
    """Return the first `name` and its `file_id` for each kind and code."""
    first_pairs = first_row_per_key(
        validate_pairs(pairs).accepted,
        ["kind", "code"],
        struct("file_id", "first_line"),
    )
    return first_pairs.select("kind", "code", "name", "file_id")


def dimension(pairs: DataFrame, kind: str) -> DataFrame:
    """Build the dimension table rows for `kind`."""
    return (
        get_first_name_per_code(pairs)
        .filter(col("kind") == kind)
        .select(
            col("code").alias(f"{kind}_id"),
            col("name").alias(f"{kind}_name"),
            "file_id",
        )
    )
