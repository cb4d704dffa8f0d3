"""Storage for the flat model: fact, dimension and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, zeroifnull

from lapledger.operators.keyed import union_by_name, union_with_label
from lapledger.schemas import (
    DIMENSIONS,
    FACT_TABLES,
    INPUT_SCHEMAS,
    RACE_RESULTS,
    TableSpec,
)
from lapledger.sinks.parquet import ParquetTable

REJECTED_LINES = TableSpec(
    "rejected_lines", f"reason string, file_id bigint, {INPUT_SCHEMAS['race_lines']}"
)
REJECTED_CODES = TableSpec(
    "rejected_codes", f"reason string, file_id bigint, {INPUT_SCHEMAS['code_lines']}"
)


class SeasonStore:
    """The Parquet tables under `root`. Facts are partitioned by year."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, self.root, spec)

    def create(self) -> None:
        """Create the two fact tables and three dimensions if they do not exist."""
        for spec in (*FACT_TABLES, *DIMENSIONS.values()):
            self.table(spec).create()

    def last_id(self, spec: TableSpec) -> int:
        """Return the highest id that a fact table has ever held, or 0.

        Each new maximum is persisted as a high-water mark, so it survives partition overwrites and
        the next lookup can skip all older files using their Parquet statistics.
        """
        watermark_table = self.table(TableSpec(f"{spec.name}_last_id", "id bigint"))
        watermark = _get_max_id(watermark_table.read())
        new_max_id = _get_max_id(self.table(spec).read().filter(col("id") > watermark))
        if new_max_id:
            watermark_table.append(
                self.spark.range(new_max_id, new_max_id + 1, numPartitions=1)
            )
        return new_max_id or watermark

    def facts(self) -> DataFrame:
        """Return the union of both fact tables, labeled by `fact_table`."""
        tables = {spec.name: self.table(spec).read() for spec in FACT_TABLES}
        return union_with_label("fact_table", tables)

    def dimensions(self) -> DataFrame:
        """Return the union of the dimensions as `kind`, `code`, `name` and source `file_id`."""
        tables = {
            kind: self.table(spec).read().toDF("code", "name", "file_id")
            for kind, spec in DIMENSIONS.items()
        }
        return union_with_label("kind", tables)

    def rejections(self) -> DataFrame:
        """Summarize each quarantined row with its target table and offending value."""
        lines = self.table(REJECTED_LINES).read()
        codes = self.table(REJECTED_CODES).read()
        return union_by_name(
            [
                lines.withColumns(
                    {
                        "target_table": lit(RACE_RESULTS.name),
                        "source": col("file_name"),
                        "detail": col("starting_grid"),
                    }
                ),
                codes.withColumns(
                    {
                        "target_table": concat("kind", lit("s")),
                        "source": col("kind"),
                        "detail": coalesce("code", "name"),
                    }
                ),
            ]
        ).select("target_table", "source", "line_id", "reason", "detail")


def _get_max_id(df: DataFrame) -> int:
    return df.agg(zeroifnull(F.max("id"))).first()[0] if df.inputFiles() else 0
