"""Streaming jobs that monitor live feed activity in event time."""

from abc import abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    bool_or,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    sort_array,
    unix_micros,
    window,
)

from lapledger.operators.keyed import union_by_name, union_with_label
from lapledger.plans.timeline.updates import is_bad_position
from lapledger.runtime import cached
from lapledger.schemas import TableSpec
from lapledger.streaming.arrivals import deduplicate_batch_by_seq
from lapledger.streaming.job import StreamJob

_MINUTE_MICROS = 60_000_000

Reader = Callable[[DataFrame], DataFrame]


def _sliding_window(window_minutes: int, slide_minutes: int) -> Column:
    return window(
        "recorded_at", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )


class _FeedMonitor(StreamJob):
    """Deduplicates updates across batches and merges the new ones into `result`."""

    input_name = "feed_positions"
    seen = TableSpec(
        "seen_updates",
        "seq bigint, recorded_at timestamp",
        partition_by=("recorded_at",),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset="recorded_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_table = self.table(self.seen)
        result_table = self.table(self.result)
        with cached(deduplicate_batch_by_seq(batch_df, seen_table, batch_id)) as new_df:
            seen_table.commit(batch_id, new_df)
            result_table.commit(
                batch_id, self.changes(new_df, partial(result_table.read, batch_id))
            )

    @abstractmethod
    def changes(self, new_df: DataFrame, read_existing: Reader) -> DataFrame:
        """Merge `new_df` with the existing result and return the rows for every affected key."""


class UpdateRateMonitor(_FeedMonitor):
    """Counts updates, active cars and invalid positions per session in sliding windows.

    Distinct counts are not additive, so each window also stores its car numbers in `cars`. The
    array is bounded by the number of cars in the session, and is sorted to improve compression.
    """

    window_minutes = 10
    slide_minutes = 5
    result = TableSpec(
        "update_rates",
        "session_key bigint, window_start timestamp, updates bigint, drivers bigint, "
        "bad_positions bigint, cars array<bigint>",
        key=("session_key", "window_start"),
        partition_by=("window_start",),
    )

    def read(self) -> DataFrame:
        return super().read().drop("cars")

    def changes(self, new_df: DataFrame, read_existing: Reader) -> DataFrame:
        key_columns = list(self.result.key)
        window_start = _sliding_window(self.window_minutes, self.slide_minutes).start
        windowed_df = new_df.withColumn("window_start", window_start)
        increments_df = windowed_df.withColumns(
            {"updates": lit(1), "bad_positions": is_bad_position().cast("int")}
        )
        cars = array_union(flatten(collect_list("cars")), collect_set("driver_number"))
        # A single aggregation counts the new updates and merges them with the existing windows.
        return (
            union_with_label(
                "is_new", {False: read_existing(windowed_df), True: increments_df}
            )
            .groupBy(key_columns)
            .agg(
                F.sum("updates").alias("updates"),
                F.sum("bad_positions").alias("bad_positions"),
                sort_array(cars).alias("cars"),
                bool_or("is_new").alias("is_touched"),
            )
            .filter("is_touched")
            .drop("is_touched")
            .withColumn("drivers", array_size("cars"))
        )


class FeedBurstMonitor(_FeedMonitor):
    """Groups each session's updates into bursts, split at inactivity gaps over `quiet_minutes`.

    Updates in the same tumbling window of `quiet_minutes` always belong to the same burst. New
    updates are therefore pre-aggregated to one interval per window before being merged with the
    existing bursts. A late-arriving interval can merge two bursts.
    """

    quiet_minutes = 10
    result = TableSpec(
        "feed_bursts",
        "session_key bigint, started_at timestamp, ended_at timestamp, updates bigint",
        key=("session_key",),
        partition_by=("session_key",),
    )

    def changes(self, new_df: DataFrame, read_existing: Reader) -> DataFrame:
        intervals_df = new_df.groupBy(
            "session_key", _sliding_window(self.quiet_minutes, self.quiet_minutes)
        ).agg(
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            count("*").alias("updates"),
        )
        sessions_df = new_df.select("session_key").distinct()
        existing_df = read_existing(new_df).join(
            sessions_df, "session_key", "left_semi"
        )

        window_spec = Window.partitionBy("session_key").orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("started_at") - unix_micros(max_previous_end)
        return (
            union_by_name([existing_df, intervals_df.drop("window")])
            .withColumn("opens", gap_micros > self.quiet_minutes * _MINUTE_MICROS)
            .withColumn("burst", count_if("opens").over(window_spec))
            .groupBy("session_key", "burst")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("updates").alias("updates"),
            )
        )
