"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

Lines are counted by hash. The texts are read twice and shuffled at most once, to join them with
the positions of the lines to drop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    isnotnull,
    length,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from lapledger.llm.tables import unnest_row, nest_row
from lapledger.llm.text import (
    WHITE_SPACE,
    ascii_lower,
    document_key,
    let,
    split_lines,
    null_to_empty,
    places,
    hash128,
)
from lapledger.operators.joins import LookupTable, join_lookup
from lapledger.runtime import stage


def drop_duplicate_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Return every row of `docs` with deduplicated `text`, its original `n_lines` and `n_dropped`.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    `min_length` code points that occurs in `min_documents` or more documents is dropped from all
    but the smallest `doc_id`, which keeps every occurrence. Other lines keep their text and order.

    A null or empty text is one empty line, and a text with all its lines dropped becomes empty.
    Rows that share a `doc_id` count as one document but are cleaned individually. Rows with a null
    id also count as one document, which sorts last. There is no limit on lines per text. Other
    columns pass through unless they collide with an output column. Empty input gives empty output.
    """
    lines = stage(_hash_lines(docs, min_length))
    long_lines = lines.filter(isnotnull("line"))
    duplicate_lines = (
        long_lines.select("line", "document.doc_id")
        .distinct()
        .groupBy("line")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("keeper"))
        .filter(col("holders") >= min_documents)
        .drop("holders")
    )
    drops_by_document = (
        join_lookup(long_lines, duplicate_lines, ["line"])
        .filter(~col("document.doc_id").eqNullSafe(col("keeper")))
        .groupBy("document")
        .agg(collect_set("position").alias("lost"))
    )
    drop_lookup = LookupTable(
        drops_by_document, ["document"], asked=lines.filter("position = 0")
    )
    text = null_to_empty("row.text")
    drop_positions = col("lost")
    return unnest_row(
        drop_lookup.join(nest_row(docs, document=document_key()), "left"),
        text=when(drop_positions.isNull(), text).otherwise(
            _remove_lines_at(text, drop_positions)
        ),
        n_lines=size(split_lines(text)).cast("long"),
        n_dropped=zeroifnull(array_size(drop_positions)).cast("long"),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the hash and position of each long line. A short first line gets a null hash."""
    lines = posexplode(split_lines(ascii_lower(null_to_empty("text")))).alias(
        "position", "line"
    )
    stripped = btrim("line", lit(WHITE_SPACE))
    return (
        docs.select(document_key().alias("document"), "text")
        .select("document", lines)
        .withColumn("line", when(length(stripped) >= min_length, hash128(stripped)))
        .filter("line IS NOT NULL OR position = 0")
    )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(places(size(lines)), positions), lambda i: lines[i]
        )

    return array_join(let(split_lines(text), filter_lines), "\n")
