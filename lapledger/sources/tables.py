"""Readers for input tables, each stored as one Parquet file or folder in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit

from lapledger.filesystem import FileSystem
from lapledger.schemas import INPUT_SCHEMAS

_SMALL_FILE_BYTES = 64 * 2**20
_DECODE_TASK_BYTES = 100 * 2**10


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_decoding(
    spark: SparkSession, data_dir: str, name: str, *keys: Column
) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning small files for parallelism.

    Spark sizes tasks by compressed bytes, so a single small file gets only one or two. Such a file
    is repartitioned by `keys`. Larger tables already have enough partitions and are not shuffled.
    """
    df = read_input(spark, data_dir, name)
    size = FileSystem(spark, data_dir).file_size(f"{data_dir}/{name}.parquet") or 0
    num_tasks = min(size // _DECODE_TASK_BYTES, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > 1 and size < _SMALL_FILE_BYTES
        else df
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with `schema` that the optimizer can prune from query plans."""
    return (
        spark.range(0).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )


def filter_by_parameters(df: DataFrame, **parameters: object) -> DataFrame:
    """Apply an equality filter for each `column=value` parameter, ignoring None values."""
    for column, value in parameters.items():
        if value is not None:
            df = df.filter(col(column) == lit(value))
    return df
