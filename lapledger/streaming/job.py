"""Base class for streaming jobs, with a Parquet file source, a checkpoint and output tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapledger.runtime import cached
from lapledger.schemas import INPUT_SCHEMAS, TableSpec
from lapledger.sinks.versioned import VersionedTable
from lapledger.sources.tables import read_input

# State grows with the number of cars, so it is kept on disk and not on the executors' heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables are stored under `root`.

    Each table commits a batch using the batch ID as its version. A batch that Spark replays after
    a crash is therefore stored exactly once, even if only some tables had committed it.
    """

    input_name: str
    static_names: tuple[str, ...] = ()
    result: TableSpec
    keeps_state = False

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def open(cls, spark: SparkSession, root: str, data_dir: str) -> Self:
        """Create the job, loading its static lookup tables from `data_dir`."""
        return cls(
            spark,
            root,
            *[read_input(spark, data_dir, name) for name in cls.static_names],
        )

    def table(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.spark, self.root, spec)

    def read(self) -> DataFrame:
        """Read the result table as of the last committed batch."""
        return self.table(self.result).read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the job's tables."""

    def start(
        self,
        input_dir: str,
        available_now: bool = False,
        max_files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start streaming from `input_dir`, resuming from the checkpoint if there is one.

        With `available_now`, stop once all available data is processed. `state_partitions` is fixed
        on the first start and defaults to the session's shuffle partition count.
        """
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[self.input_name])
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        writer = (
            self.prepare(reader.parquet(input_dir, recursiveFileLookup=True))
            .writeStream.outputMode("update" if self.keeps_state else "append")
            .option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(self._take)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        if not self.keeps_state:
            return writer.start()
        with _override_state_settings(self.spark, state_partitions):
            return writer.start()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Only the last batch can be replayed. Skipping an earlier batch ID would lose new rows.
        if batch_id < self.table(self.result).next_version() - 1:
            raise RuntimeError(
                f"the tables in {self.root} are ahead of the saved progress"
            )
        if not self.keeps_state:
            self.store(self._in_own_session(batch_df), batch_id)
            return
        # Spark commits state as the batch is evaluated, so materialize it exactly once, even if
        # every table then skips it.
        with cached(batch_df):
            batch_df.count()
            self.store(self._in_own_session(batch_df), batch_id)

    def _in_own_session(self, batch_df: DataFrame) -> DataFrame:
        """Rebind a micro-batch to the job's SparkSession.

        The batch's session has adaptive query execution disabled, so it lacks runtime size checks
        and skew handling.
        """
        empty_df = self.spark.range(0).select().limit(0)
        return empty_df.unionByName(batch_df, allowMissingColumns=True)


@contextmanager
def _override_state_settings(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the state store settings so that a query can copy them at startup.

    State store settings that the user has configured are not overridden.
    """
    with _SETTINGS_LOCK:
        original_conf = spark.conf.getAll
        settings = {
            key: value
            for key, value in _STATE_SETTINGS.items()
            if key not in original_conf
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in settings:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)
