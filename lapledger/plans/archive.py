"""Read access to the nested data model for reports and analyses."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from lapledger.functions.ranked_lists import (
    LIST_COLUMNS,
    collect_entries,
    encode_entries,
)
from lapledger.operators.joins import join_lookup
from lapledger.operators.keyed import first_row_per_key
from lapledger.operators.rankings import list_entries, ranked_list
from lapledger.runtime import stage
from lapledger.schemas import ARCHIVE_TABLES, LIST_ENTRIES
from lapledger.sources.tables import filter_by_parameters, read_for_decoding, read_input

_RACES_PER_BUCKET = 32
_MEETING_KEY = ["season_id", "race_id"]


def race_bucket() -> Column:
    """Return a bucket of consecutive races, for use with `season_id` as a partition key.

    This splits long seasons while colocating adjacent races. The same drivers compete all season,
    so their rows can be partially aggregated within one task before a shuffle.
    """
    return floor(col("race_id") / _RACES_PER_BUCKET)


def explode_meeting_entries(meetings: DataFrame) -> DataFrame:
    """Explode both lists (encoded, decoded or sparse) of each meeting into `list_entries` rows."""
    return list_entries(
        meetings.unpivot(_MEETING_KEY, LIST_COLUMNS, "list_name", "list"), "list"
    )


@dataclass(frozen=True)
class Archive:
    """The four archive tables, loaded lazily through `table`.

    IDs are unique only within a season, so every join key includes `season_id`. The dimension
    tables grow with the results, so Spark chooses a broadcast or shuffle join based on their size.

    If `keeps_entries` is set, lists are read from a fifth table, `list_entries`. This avoids
    decoding and also supports lists whose encoded string is too long to store in a row.
    """

    table: Callable[[str], DataFrame]
    keeps_entries: bool = False

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create an archive backed by the tables in `data_dir`."""

        @cache
        def load_table(name: str) -> DataFrame:
            if name != "race_results":
                return read_input(spark, data_dir, f"archive_{name}")
            partition_keys = col("season_id"), race_bucket()
            return read_for_decoding(
                spark, data_dir, "archive_results", *partition_keys
            )

        return cls(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Self:
        return cls(tables.__getitem__, LIST_ENTRIES.name in tables)

    @classmethod
    def from_sparse(cls, table: Callable[[str], DataFrame]) -> Self:
        """Create an archive from four tables, deriving encoded lists and entries from sparse lists."""

        def load_table(name: str) -> DataFrame:
            if name == LIST_ENTRIES.name:
                return explode_meeting_entries(table("race_results"))
            if name != "race_results":
                return table(name)
            return table(name).withColumns(
                {column: encode_entries(column) for column in LIST_COLUMNS}
            )

        return cls(load_table, keeps_entries=True)

    def for_year(self, year: int | None) -> Self:
        """Filter meetings to `year`, or keep all of them if it is None."""
        return self.with_meetings(filter_by_parameters(self.race_results, year=year))

    def for_seasons(self, seasons: DataFrame) -> Self:
        """Filter every table to the `season_id` values in `seasons`."""
        return replace(
            self, table=lambda name: self.table(name).join(seasons, "season_id", "semi")
        )

    def decoded(self) -> Self:
        """Return an archive with its lists decoded once and staged for reuse across queries."""
        meetings = self.with_whole_lists(self.race_results)
        lists = {column: ranked_list(meetings, column) for column in LIST_COLUMNS}
        return replace(
            self.with_meetings(stage(meetings.withColumns(lists))), keeps_entries=False
        )

    def with_meetings(self, meetings: DataFrame) -> Self:
        return replace(
            self,
            table=lambda name: meetings if name == "race_results" else self.table(name),
        )

    def with_whole_lists(self, meetings: DataFrame) -> DataFrame:
        """Return `meetings` with both lists complete, rebuilt from `list_entries` if available."""
        if not self.keeps_entries:
            return meetings
        lists = [
            collect_entries(col("list_name") == name).alias(name)
            for name in LIST_COLUMNS
        ]
        sparse_lists = self.table(LIST_ENTRIES.name).groupBy(_MEETING_KEY).agg(*lists)
        return meetings.drop(*LIST_COLUMNS).join(sparse_lists, _MEETING_KEY, "left")

    @property
    def constructors(self) -> DataFrame:
        return self.table("constructors")

    @property
    def drivers(self) -> DataFrame:
        return self.table("drivers")

    @property
    def tracks(self) -> DataFrame:
        return self.table("tracks")

    @property
    def race_results(self) -> DataFrame:
        return self.table("race_results")

    def all_entries(self) -> DataFrame:
        """Return the qualifying and race entries in the `list_entries` schema."""
        if not self.keeps_entries:
            return explode_meeting_entries(self.race_results)
        return self.table(LIST_ENTRIES.name).join(
            self.race_results, _MEETING_KEY, "semi"
        )

    def qualifying_entries(self) -> DataFrame:
        return self._entries("quali_positions")

    def race_entries(self) -> DataFrame:
        return self._entries("race_positions")

    def create_views(self) -> None:
        """Register the four tables, `qualifying_entries` and `race_entries` as temporary views."""
        for spec in ARCHIVE_TABLES:
            self.table(spec.name).createOrReplaceTempView(spec.name)
        self.qualifying_entries().createOrReplaceTempView("qualifying_entries")
        self.race_entries().createOrReplaceTempView("race_entries")

    def with_driver(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Add `driver_name` and `extra_columns`, dropping rows with no matching driver."""
        join_keys = ["season_id", "driver_id"]
        return df.join(
            self.drivers.select(*join_keys, "driver_name", *extra_columns), join_keys
        )

    def with_constructor(self, df: DataFrame) -> DataFrame:
        """Add `constructor_name`, dropping rows with no matching constructor."""
        return df.join(self.constructors, ["season_id", "constructor_id"])

    def with_names(self, df: DataFrame) -> DataFrame:
        return self.with_constructor(self.with_driver(df))

    def circuits(self) -> DataFrame:
        """Deduplicate tracks by season and circuit so that joins do not duplicate meetings."""
        return first_row_per_key(self.tracks, ["season_id", "circuit_key"], "track_id")

    def meetings_with_track(self, how: str = "inner") -> DataFrame:
        """Join meetings to their tracks. By default, meetings with no matching track are dropped."""
        return join_lookup(
            self.race_results, self.circuits(), ["season_id", "circuit_key"], how
        )

    def meetings_at(self, track_name: str) -> DataFrame:
        """Return the meetings at a track.

        Circuits are filtered before the lookup is sized, so they are usually broadcast.
        """
        circuits = self.circuits().filter(col("track_name") == track_name)
        return join_lookup(self.race_results, circuits, ["season_id", "circuit_key"])

    def _entries(self, list_name: str) -> DataFrame:
        meetings = self.race_results.drop(*{*LIST_COLUMNS} - {list_name})
        if not self.keeps_entries:
            return list_entries(meetings, list_name)
        entries = filter_by_parameters(
            self.table(LIST_ENTRIES.name), list_name=list_name
        )
        return meetings.drop(list_name).join(entries.drop("list_name"), _MEETING_KEY)
