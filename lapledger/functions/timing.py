"""Parsers for lap times, race times, gaps and timestamps. Durations are in milliseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    instr,
    left,
    lit,
    overlay,
    replace,
    rpad,
    substring,
    substring_index,
    translate,
    when,
)

_LAP_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9][.:][0-9]{1,3}\z"
_RACE_TIME_PATTERN = r"\A[0-9]{1,2}(:[0-5][0-9]){1,2}\.[0-9]{3}\z"
_GAP_PATTERN = r"\A\+[0-9]{1,5}\.[0-9]{3}\z"
_LAPS_DOWN_PATTERN = r"\A\+[0-9]{1,3} laps?\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


def _parse_digits(text: Column) -> Column:
    return translate(text, "+:.", "").try_cast("long")


def lap_time_ms(cell: str) -> Column:
    """Parse a lap time such as 1:22.400, 01:22.4 or 1:22:400."""
    text = col(cell)
    colon_pos = instr(text, ":")
    minutes = left(text, colon_pos - 1).try_cast("long")
    seconds = substring(text, colon_pos + 1, 2).try_cast("long")
    millis = rpad(substring(text, colon_pos + 4, 3), 3, "0").try_cast("long")
    return when(
        text.rlike(_LAP_TIME_PATTERN), minutes * 60_000 + seconds * 1_000 + millis
    )


def race_time_ms(cell: str) -> Column:
    """Parse a winner's race time in h:mm:ss.SSS or m:ss.SSS format."""
    text = col(cell)
    digits = _parse_digits(text)
    hours = floor(digits / 10_000_000)
    minutes = floor(digits / 100_000) % 100
    return when(
        text.rlike(_RACE_TIME_PATTERN),
        hours * 3_600_000 + minutes * 60_000 + digits % 100_000,
    )


def gap_ms(cell: str) -> Column:
    """Parse the gap to the winner in +s.SSS format."""
    text = col(cell)
    return when(text.rlike(_GAP_PATTERN), _parse_digits(text))


def laps_down(cell: str) -> Column:
    """Extract the lap count from "+N lap" or "+N laps"."""
    text = col(cell)
    return when(
        text.rlike(_LAPS_DOWN_PATTERN), substring_index(text, " ", 1).try_cast("int")
    )


def parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 timestamp; null if it has no offset, since the time zone is ambiguous."""
    text = replace(column, lit(","), lit("."))
    seconds_pos = len("yyyy-MM-ddTHH:mm") + 1
    has_seconds = substring(text, seconds_pos, 1) == ":"
    normalized = when(has_seconds, text).otherwise(
        overlay(text, lit(":00"), seconds_pos, 0)
    )
    return when(col(column).rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp"))
