"""Parsers for the text cells of result files. Malformed input returns null instead of raising."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, when

# Fallback code for names missing from the code files, and the year pattern in season file names.
UNKNOWN = "UNKNOWN"
YEAR_PATTERN = r"Formula1_([0-9]{4})"


def extract_file_year(file_name: str | Column, pattern: str = YEAR_PATTERN) -> Column:
    """Extract the year from a file name, using group 1 of the first match of `pattern`."""
    return nullif(regexp_extract(file_name, pattern, 1), lit("")).try_cast("int")


def is_blank(columns: Iterable[str]) -> Column:
    """Return whether all the given columns are null."""
    return coalesce(*columns).isNull()


def has_text(column: str) -> Column:
    """Return whether the value is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def fill_unknown(code_column: str) -> Column:
    """Replace null or empty codes with UNKNOWN."""
    return when(has_text(code_column), col(code_column)).otherwise(UNKNOWN)


def parse_integer(column: str, data_type: str = "int") -> Column:
    """Parse ASCII digits as `data_type`, allowing a sign and space padding; null on overflow."""
    text = col(column)
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast(data_type))


def parse_unsigned_int(column: str) -> Column:
    """Parse a value of strictly one to four ASCII digits: a position, car number or points."""
    text = col(column)
    return when(text.rlike(r"\A[0-9]{1,4}\z"), text.try_cast("int"))


def rank(column: str) -> Column:
    """Parse a position as a numeric rank. NC, DQ and 0 return null."""
    return nullif(parse_unsigned_int(column), lit(0))
