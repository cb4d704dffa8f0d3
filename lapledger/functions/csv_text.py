"""Parse CSV text stored in a column.

Spark's CSV reader operates on files and matches columns across files by position. Downloads are
stored as table rows, each with its own header, so they are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_BLANK_RECORD_PATTERN = r'\A(?:"")?+(?:,(?:"")?+)*+\z'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def records(column: str) -> Column:
    """Return the records with a non-empty cell, header first. Quoted cells may span lines."""
    text = ltrim(column, lit(_BYTE_ORDER_MARK))
    lines = regexp_extract_all(text, lit(_RECORD_PATTERN), 0)
    return F.filter(lines, lambda line: ~line.rlike(_BLANK_RECORD_PATTERN))


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(cell)


def cells(record: Column) -> Column:
    """Split a record into unquoted cells, preserving whitespace."""
    raw_cells = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )
