"""Corpus table schemas, and helpers for passing input columns through an operator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

# Columns mapped to None keep their stored type.
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "embeddings": {"vec_id": "bigint", "embedding": None, "label": None},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` and conform it to the declared schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), table_name
    )


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's declared columns in order and cast them to their declared types."""
    columns = TABLE_SCHEMAS[table_name].items()
    return df.select(
        [col(name).cast(dtype) if dtype else name for name, dtype in columns]
    )


def nest_row(df: DataFrame, **helper_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `helper_cols`."""
    aliased_cols = [column.alias(name) for name, column in helper_cols.items()]
    return df.select(struct("*").alias("row"), *aliased_cols)


def unnest_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten `row` and add `result_cols`, replacing fields of the same name (case-insensitive)."""
    fields = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in fields}
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return df.select(*columns.values())
