"""Streaming ingestion of race lines, position responses and position updates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from lapledger.functions.cells import is_blank
from lapledger.operators.validation import validate_rows
from lapledger.plans.seasons.codes import with_codes
from lapledger.plans.seasons.files import validate_lines
from lapledger.plans.seasons.store import REJECTED_LINES
from lapledger.plans.timeline.updates import update_faults
from lapledger.runtime import cached, run_concurrently
from lapledger.schemas import INPUT_SCHEMAS, RACE_RAW_COLUMNS, RACE_RESULTS, TableSpec
from lapledger.sources.responses import parse_response_elements, skip_reason
from lapledger.streaming.arrivals import deduplicate_batch
from lapledger.streaming.job import StreamJob

_REQUEST_KEY_COLUMNS = ("season_id", "request_key")


class RaceLineIngest(StreamJob):
    """Appends race lines with their lookup codes to a fact table; quarantines invalid grid slots."""

    input_name = "race_lines"
    static_names = ("code_lines",)
    result = TableSpec(
        "race_results",
        "line_id bigint, season_id bigint, year int, track_code string, driver_code string, "
        "constructor_code string, position string, starting_grid int",
    )
    rejected = REJECTED_LINES

    def __init__(self, spark: SparkSession, root: str, codes_df: DataFrame):
        super().__init__(spark, root)
        self._codes = codes_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(~is_blank(RACE_RAW_COLUMNS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = validate_lines(batch_df, RACE_RESULTS)
        run_concurrently(
            self.spark,
            partial(
                self.table(self.result).commit,
                batch_id,
                with_codes(valid_df, self._codes),
            ),
            partial(self.table(self.rejected).commit, batch_id, rejected_df),
        )


class ResponseIngest(StreamJob):
    """Upserts the rows of the latest valid position response for each request.

    An invalid response never deletes existing rows.
    """

    input_name = "landed_files"
    result = TableSpec(
        "position_updates",
        "season_id bigint, request_key string, element_no bigint, file_id bigint, "
        "driver_number bigint, position int",
        key=_REQUEST_KEY_COLUMNS,
    )
    # An empty response has no rows but must still supersede older ones, so it is tracked here.
    in_use = TableSpec(
        "responses_in_use",
        "season_id bigint, request_key string, file_id bigint",
        key=_REQUEST_KEY_COLUMNS,
        partition_by=("season_id",),
    )
    rejected = TableSpec(
        "rejected_downloads", f"reason string, {INPUT_SCHEMAS['landed_files']}"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("kind") == "position")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        null_key_reason = when(col("request_key").isNull(), "null_request_key")
        with cached(
            batch_df.withColumn("reason", coalesce(skip_reason(), null_key_reason))
        ) as flagged_df:
            rejected_df = flagged_df.filter("reason IS NOT NULL")
            run_concurrently(
                self.spark,
                partial(
                    self._replace_older, flagged_df.filter("reason IS NULL"), batch_id
                ),
                partial(self.table(self.rejected).commit, batch_id, rejected_df),
            )

    def _replace_older(self, valid_df: DataFrame, batch_id: int) -> None:
        in_use_table = self.table(self.in_use)
        latest_df = valid_df.groupBy(*_REQUEST_KEY_COLUMNS).agg(
            F.max("file_id").alias("file_id")
        )
        existing_df = in_use_table.read(
            before=batch_id, near=valid_df
        ).withColumnRenamed("file_id", "used")
        joined_df = latest_df.join(existing_df, list(_REQUEST_KEY_COLUMNS), "left")
        in_use_table.commit(
            batch_id, joined_df.filter("used IS NULL OR file_id > used")
        )

        changed_df = in_use_table.read_version(batch_id)
        updates_df = parse_response_elements(
            valid_df.join(changed_df, "file_id", "left_semi"), "position"
        )
        self.table(self.result).commit(batch_id, updates_df, cleared=changed_df)


class CleanUpdateIngest(StreamJob):
    """Appends valid updates, deduplicating within and across batches regardless of `seq`."""

    input_name = "feed_positions"
    result = TableSpec(
        "clean_updates",
        "session_key bigint, driver_number bigint, recorded_at timestamp, position int",
        partition_by=("recorded_at",),
    )
    rejected = TableSpec(
        "invalid_updates", f"reason string, {INPUT_SCHEMAS['feed_positions']}"
    )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = validate_rows(batch_df, update_faults())
        result_table = self.table(self.result)
        columns = self.result.columns
        new_df = deduplicate_batch(
            valid_df.select(columns), result_table, batch_id, columns
        )
        run_concurrently(
            self.spark,
            partial(result_table.commit, batch_id, new_df),
            partial(self.table(self.rejected).commit, batch_id, rejected_df),
        )
