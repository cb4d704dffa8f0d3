"""Utilities for intermediate storage and job execution.

Intermediate results are written to the shared directory set by `spark.checkpoint.dir`, so losing an
executor causes a retry rather than a job failure.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SLICE_ROWS_SETTING = "spark.lapledger.sliceRows"
DEFAULT_SLICE_ROWS = 32_768
TASK_ROWS_SETTING = "spark.lapledger.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Directories created by `stage` during the current step of an `IterationScope`.
_STEP_FOLDERS: ContextVar[list[str]] = ContextVar("step_folders")


def get_slice_rows(spark: SparkSession) -> int:
    """Return the approximate row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, using the estimated `row_count` to bound the rows per task.

    Spark sizes shuffle partitions by compressed bytes, but narrow rows use up to twenty times as
    much memory once sorted and grouped. Input that fits in one task is returned unchanged.
    """
    spark = rows.sparkSession
    num_tasks = -(
        -row_count // int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        rows.repartition(max(num_tasks, get_shuffle_partitions(spark)), *keys)
        if num_tasks > 1
        else rows
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="lapledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"{get_shared_folder(spark)}/lapledger-{spark.sparkContext.applicationId}"
    return f"{app_dir}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` as Parquet, so downstream reads get pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = new_run_path(spark, "stage")
    rows.write.parquet(path, partitionBy=list(partition_by))
    _STEP_FOLDERS.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationScope:
    """Limits an iterative job's staged data to two steps, regardless of the iteration count.

    Data staged in a step stays readable until the next step completes, and is then deleted. Cleanup
    covers only directories created by `stage` in the step's own thread. Data staged outside a step
    and the last step's tables are retained, and a failed step deletes nothing.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._last_folders: list[str] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        folders = []
        token = _STEP_FOLDERS.set(folders)
        try:
            yield
        finally:
            _STEP_FOLDERS.reset(token)
        stale_folders, self._last_folders = self._last_folders, folders
        for folder in map(self._spark._jvm.org.apache.hadoop.fs.Path, stale_folders):
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                folder, True
            )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a small result. Cheaper than `stage`, but gives Spark no new size statistics."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def run_with_metrics(
    action: Callable[[DataFrame], Any], rows: DataFrame, **aggregates: Column
) -> tuple[Any, dict[str, Any]]:
    """Run `action` on `rows` and return its result with `aggregates` observed in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    result = action(rows.observe(observation, *metric_exprs))
    return result, observation.get


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage and count `rows` in a single pass, e.g. for an iterative job's termination check."""
    staged, metrics = run_with_metrics(stage, rows, rows_staged=count("*"))
    return staged, metrics["rows_staged"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def once(func: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize `func` so it runs only once, even when called from `run_concurrently` threads."""
    lock, memoized = Lock(), cache(func)

    def wrapper() -> Any:
        with lock:
            return memoized()

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
