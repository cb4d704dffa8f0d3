"""Run each streaming job on its full input table from a data directory (see `replay`)."""

from pyspark.sql import DataFrame, SparkSession

from lapledger.runtime import new_run_path
from lapledger.sources.tables import read_input
from lapledger.streaming import ingest, monitors
from lapledger.streaming.job import StreamJob
