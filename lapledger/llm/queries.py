"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    try_parse_url,
)

from lapledger.llm import toxicity
from lapledger.llm.chat import format_chats, compute_chat_digests
from lapledger.llm.co_training import co_train
from lapledger.llm.collocations import find_collocations
from lapledger.llm.embedding_dedup import find_embedding_groups
from lapledger.llm.line_dedup import drop_duplicate_lines
from lapledger.llm.manifest import Manifest
from lapledger.llm.mixing import mix, with_sampling_keys
from lapledger.llm.packing import pack_documents
from lapledger.llm.quality_rules import BASE_RULES, assess
from lapledger.llm.quality_views import build_document_views
from lapledger.llm.sampling import is_held_out
from lapledger.llm.simhash import find_near_duplicate_groups
from lapledger.llm.substring_dedup import remove_duplicate_substrings
from lapledger.llm.tables import read_table
from lapledger.llm.token_counts import token_count
from lapledger.llm.vocabularies import (
    SENTENCEPIECE_FILE,
    load_piece_scores,
    vocabulary_path,
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using a unigram model over a SentencePiece vocabulary."""
    scores = load_piece_scores(vocabulary_path(SENTENCEPIECE_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_count(col("text"), scores).alias("n_tokens"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label and its group representative."""
    return find_embedding_groups(read_table(spark, data_dir, "embeddings"))


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of each formatted conversation's turns and of the text in its loss spans."""
    return compute_chat_digests(
        format_chats(read_table(spark, data_dir, "conversations"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality.

    The model is co-trained on all labels except the held-out set. Pages are matched to documents
    by the id in the last segment of the URL path.
    """
    path = try_parse_url("url", lit("PATH"))
    doc_id = regexp_extract(path, r"/(\d+)(\.\w+|/)?$", 1).try_cast("long")
    pages = read_table(spark, data_dir, "pages").withColumn("doc_id", doc_id)
    views = build_document_views(read_table(spark, data_dir, "documents"), pages)
    model = co_train(
        views, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return model.score(views).withColumn("held_out", is_held_out())


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pieces.drop("token_ids")


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped per document, with a digest of the remaining text."""
    deduped_df = drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on all but the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored_df = docs.withColumns(
        {"held_out": is_held_out(), "found": model.assess(col("text"))}
    )
    predicted = (col("found.score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", "held_out", "found.score", predicted, "found.passage_score"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    keyed_df = with_sampling_keys(read_table(spark, data_dir, "documents"))
    return mix(keyed_df.select("doc_id", "source", "size", "sampling_key")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, whether it passes the quality rules, and any violations."""
    docs = read_table(spark, data_dir, "documents")
    assessed_df = docs.select("doc_id", assess(col("text")).alias("verdict"))
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assessed_df.select("doc_id", "verdict.*").select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "broken_rules",
    )


def top_collocations(
    spark: SparkSession, data_dir: str, count: int = 2_000
) -> DataFrame:
    """Return the top-scoring bigrams and trigrams per language, with their counts and scores."""
    return find_collocations(read_table(spark, data_dir, "documents"), top=count)


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Merkle root of all documents and an inclusion proof for each document."""
    return Manifest.build(read_table(spark, data_dir, "documents")).proofs()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes each document shares with earlier ones, with a digest of the remainder."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    num_spans = size("removed_spans").cast("long").alias("n_spans")
    digest = sha2("kept_bytes", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_bytes", "n_removed", num_spans, digest)
