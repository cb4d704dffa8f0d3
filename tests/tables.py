"""Helpers for writing small test input files and tables."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from lapledger.schemas import INPUT_SCHEMAS

START = datetime(2030, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_files(output_dir, text_by_path):
    """Write text files at paths relative to `output_dir` and return the directory path."""
    for relative_path, text in text_by_path.items():
        (output_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / relative_path).write_bytes(text.encode())
    return str(output_dir)


def write_tables(output_dir, **tables):
    """Write each input table's rows as Parquet and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        fields = [column.split() for column in INPUT_SCHEMAS[name].split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
