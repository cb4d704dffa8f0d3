"""Plain Parquet tables that any Spark job can read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lapledger.filesystem import FileSystem
from lapledger.operators.keyed import join_null_safe
from lapledger.runtime import run_with_metrics
from lapledger.schemas import TableSpec
from lapledger.sinks.swaps import FolderSwapManager
from lapledger.sources.tables import create_empty_df

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the table's columns by name, filling missing optional columns with null."""
    source_columns = {*df.columns, *spec.required}
    return df.selectExpr(
        *[
            f"CAST({column if column in source_columns else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in spec.types.items()
        ]
    )


def append_and_count(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append `df` to a Parquet folder and return the row count observed during the write."""

    def write(observed_df: DataFrame) -> None:
        observed_df.write.parquet(path, "append", partitionBy=list(partition_by))

    _, metrics = run_with_metrics(write, df, written=count("*"))
    return metrics["written"]


def replace_folder(df: DataFrame, parent: str, name: str) -> int:
    """Overwrite `<parent>/<name>` with `df` and return the number of rows written.

    A crash leaves either the old data or a pending swap that the next job on `parent` completes.
    """
    with FolderSwapManager(df.sparkSession, parent).replacing(name) as staging_path:
        return append_and_count(df, staging_path)


class ParquetTable:
    """A Parquet table at `<root>/<table name>` whose schema is enforced on read and write.

    Reads and writes first recover any change that was interrupted by a crash.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._files = FileSystem(spark, root)
        self._swaps = FolderSwapManager(spark, self.path)

    def create(self) -> None:
        """Create the table if it does not exist. An existing table must have the same schema."""
        schema_path = f"{self.path}/_schema.ddl"
        if not self._files.exists(schema_path):
            self._files.write_new(schema_path, self.spec.schema)
        elif (stored_schema := self._files.read_text(schema_path)) != self.spec.schema:
            raise ValueError(
                f"{self.path} holds ({stored_schema}), not ({self.spec.schema})"
            )

    def read(self) -> DataFrame:
        if self._is_untouched():
            return create_empty_df(self.spark, self.spec.schema)
        return (
            self.spark.read.schema(self.spec.schema)
            .parquet(self.path)
            .select(self.spec.columns)
        )

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written."""
        self._swaps.recover()
        return self._write(df, self.path)

    def append_whole(self, df: DataFrame) -> int:
        """Like `append`, but all-or-nothing in the event of a crash."""
        with self._swaps.adding() as staging_path:
            return self._write(df, staging_path)

    def insert_new(self, df: DataFrame) -> int:
        """Insert rows whose key is not in the table yet. Without a key, match on all columns."""
        if self._is_untouched():
            return self.append(df)
        keys = self.spec.key or self.spec.columns
        new_df = join_null_safe(
            conform_to_schema(df, self.spec), self.read(), keys, "left_anti"
        )
        return self.append(new_df)

    def replace_partition(self, value: int | None, df: DataFrame) -> int:
        """Overwrite one partition with the matching rows of `df`, even if there are none."""
        (column,) = self.spec.partition_by
        partition_df = conform_to_schema(df, self.spec).filter(
            col(column).eqNullSafe(value)
        )
        name = _NULL_PARTITION if value is None else f"{value:d}"
        return replace_folder(partition_df.drop(column), self.path, f"{column}={name}")

    def _write(self, df: DataFrame, path: str) -> int:
        return append_and_count(
            conform_to_schema(df, self.spec), path, self.spec.partition_by
        )

    def _is_untouched(self) -> bool:
        self._swaps.recover()
        return all(name.startswith(("_", ".")) for name in self._files.names(self.path))
