"""Load feed build inputs from record tables or raw responses."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lapledger.operators.joins import join_lookup
from lapledger.runtime import run_with_metrics, run_concurrently, stage
from lapledger.sources.downloads import latest, filter_successful_downloads
from lapledger.sources.responses import count_failed, log_skipped, staged_elements
from lapledger.sources.tables import read_input

# Maps each feed to the column populated from its request key, or None if it has no request key.
_REQUEST_KEY_COLUMNS = {
    "drivers": None,
    "meetings": None,
    "sessions": "meeting_key",
    "position": "session_key",
}


@dataclass(frozen=True)
class Feeds:
    """DataFrames for the four feeds, with record order defined by `seq`.

    `scope` lists the additional join keys used when matching meeting keys and session keys.
    """

    drivers: DataFrame
    meetings: DataFrame
    sessions: DataFrame
    positions: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the four feed tables from a data directory."""
        table_names = (
            "feed_drivers",
            "feed_meetings",
            "feed_sessions",
            "feed_positions",
        )
        return cls(*[read_input(spark, data_dir, name) for name in table_names])

    @classmethod
    def from_downloads(cls, downloads: DataFrame) -> Self:
        """Build the feeds from each request's latest successful response.

        Each response is parsed once and staged. Failed downloads and malformed responses are
        counted and skipped.
        """
        parse_tasks = [
            partial(_parse_feed_records, downloads, *feed)
            for feed in _REQUEST_KEY_COLUMNS.items()
        ]
        spark = downloads.sparkSession
        failed_count, *parse_results = run_concurrently(
            spark, partial(count_failed, downloads), *parse_tasks
        )
        feed_dfs, malformed_counts = zip(*parse_results)
        log_skipped(failed_count, sum(malformed_counts))
        return cls(*feed_dfs, scope=("season_id",))

    def for_season(self, season_id: int | None) -> Self:
        """Filter the feeds to one season, or return them unchanged if `season_id` is None."""
        if season_id is None:
            return self
        season_filter = col("season_id") == season_id
        return self._narrowed(
            self.drivers.filter(season_filter), self.meetings.filter(season_filter)
        )

    def for_seasons(self, seasons_df: DataFrame) -> Self:
        """Filter the feeds to the seasons in `seasons_df`, which must be distinct."""
        feed_dfs = self.drivers, self.meetings
        return self._narrowed(
            *[join_lookup(df, seasons_df, ["season_id"]) for df in feed_dfs]
        )

    def for_meetings(self, meeting_keys_df: DataFrame) -> Self:
        """Filter all feeds but drivers to the given distinct (`season_id`, `meeting_key`) pairs."""
        return self._narrowed(
            self.drivers,
            join_lookup(self.meetings, meeting_keys_df, meeting_keys_df.columns),
        )

    def _narrowed(self, drivers_df: DataFrame, meetings_df: DataFrame) -> Self:
        """Filter sessions and position updates to the given meetings before aggregation.

        The session key range is also pushed down to the scan to enable file skipping.
        """
        meeting_join_keys = [*self.scope, "meeting_key"]
        session_join_keys = [*self.scope, "session_key"]
        session_key = col("session_key")
        matched_sessions_df = join_lookup(
            self.sessions,
            meetings_df.select(meeting_join_keys).distinct(),
            meeting_join_keys,
        )
        sessions_df, bounds = run_with_metrics(
            stage, matched_sessions_df, low=F.min(session_key), high=F.max(session_key)
        )
        in_range_df = self.positions.filter(
            session_key.between(bounds["low"], bounds["high"])
        )
        positions_df = join_lookup(
            in_range_df,
            sessions_df.select(session_join_keys).distinct(),
            session_join_keys,
        )
        return type(self)(
            drivers_df, meetings_df, sessions_df, positions_df, self.scope
        )


def _parse_feed_records(
    downloads: DataFrame, kind: str, asked_by: str | None
) -> tuple[DataFrame, int]:
    """Return a feed's parsed records and its malformed response count."""
    request_key = col("request_key")
    numeric_key = col("request_key").try_cast("long")
    has_valid_key = (
        numeric_key.cast("string") == request_key if asked_by else request_key.isNull()
    )
    responses_df = latest(
        filter_successful_downloads(downloads, [kind]).filter(has_valid_key)
    )
    elements_df, malformed_count = staged_elements(responses_df, kind)
    records_df = elements_df.filter("is_record").withColumnRenamed("element_no", "seq")
    if asked_by:
        records_df = records_df.withColumn(asked_by, numeric_key)
    return records_df.drop("file_id", "request_key", "is_record"), malformed_count
