"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last return the `documents` schema and drop any extra columns. Their output is materialized to
shared storage, so losing an executor never recomputes more than part of one stage.
Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lapledger.llm.line_dedup import drop_duplicate_lines
from lapledger.llm.mixing import mix, repeat_copies, with_sampling_keys
from lapledger.llm.packing import pack_documents
from lapledger.llm.quality_rules import filter_by_quality_rules
from lapledger.llm.simhash import drop_near_duplicates
from lapledger.llm.tables import conform_to_schema, read_table
from lapledger.runtime import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Each row is evaluated independently on its full text, so duplicates pass or fail together.
    Thresholds are inclusive, and nulls in other columns do not affect the result.
    """
    return filter_by_quality_rules(_conform_documents(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in the first document that has it, and update `n_chars`.

    No rows are dropped, even if they end up empty. Null text becomes an empty string, and long
    texts are processed in full. Rows with the same id, including exact duplicates, are not
    deduplicated against each other. Null ids sort last.
    """
    deduped_df = drop_duplicate_lines(_conform_documents(docs))
    return _conform_documents(deduped_df.withColumn("n_chars", length("text")))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each cluster of exact and near duplicates.

    Fingerprints cover the full text, regardless of length. Null texts and texts without words form
    one cluster. Null ids sort last, and ties on id are broken by a hash of the text.
    """
    return drop_near_duplicates(_conform_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, preserving document ids.

    Rows with a null source are treated as one source. Null or empty text has size zero, and
    documents are never truncated. Duplicate rows count as separate documents. They tie in the
    sampling order, and as many are selected as fit in the source's share.
    """
    return _conform_documents(
        repeat_copies(mix(with_sampling_keys(_conform_documents(docs))))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2048-token sequences.

    Null or empty text yields only the end token, and text longer than a sequence is split into
    chunks. Null ids are preserved. Ties between chunks are broken by a hash of their rows.
    """
    return pack_documents(_conform_documents(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_transform) = STAGES
    for _, transform in upstream_stages:
        docs = stage(transform(spark, docs, sf_dir))
    return final_transform(spark, docs, sf_dir)


def _conform_documents(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, "documents")
