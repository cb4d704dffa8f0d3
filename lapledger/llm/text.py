"""Shared column expressions for text processing. All of them run in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_words(text: Column) -> Column:
    """Extract the words delimited by ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split the text on line feeds. An empty string produces one empty line."""
    return split(text, "\n")


def occurrences(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def places(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def phrase(words: Column, start: Column, length: int) -> Column:
    """Join up to `length` words with spaces, beginning at index `start`."""
    return concat_ws(" ", *[get(words, start + offset) for offset in range(length)])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` uses it in a loop."""
    return transform(array(value), body)[0]


def hash128(*columns: Column | str) -> Column:
    """Compute a 128-bit hash, since 64-bit hashes would collide on the lines of a large corpus."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same `doc_id`.

    Keys sort by `doc_id`, nulls last.
    """
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )
