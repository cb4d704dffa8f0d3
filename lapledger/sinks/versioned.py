"""Versioned Parquet tables that support upserts and exactly-once appends.

Updating Parquet in place is not atomic and rewrites the whole table. Instead, each commit writes a
delta folder of only the changed rows, which becomes visible once a manifest references it. Partial
writes are never visible, and replayed versions are skipped. No files are deleted.

A table can be partitioned by one column: a timestamp by week, or a number or string by key ranges
that split as they grow. A commit then reads and compacts only the affected partitions, which stay
small regardless of how much history the table holds.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from lapledger.filesystem import FileSystem
from lapledger.operators.keyed import union_by_name
from lapledger.schemas import TableSpec
from lapledger.sinks.key_ranges import KeyRanges, find_split_keys
from lapledger.sinks.manifests import ManifestStore
from lapledger.sinks.parquet import conform_to_schema
from lapledger.sources.tables import create_empty_df

RANGE_ROWS_SETTING = "spark.lapledger.rangeRows"
DEFAULT_RANGE_ROWS = 1_000_000

# Unix weeks start on a Thursday, so a race weekend falls within a single partition.
_WEEK_MICROS = 7 * 24 * 3600 * 10**6
_UNPARTITIONED = ""

# Maps each partition to its folders, oldest first, as (name, compaction tier, row count).
_Folders = Mapping[str, Sequence[tuple[str, int, int]]]


class VersionedTable:
    """A merge-on-read table where each version replaces all earlier rows for the keys it contains.

    The key may cover many rows, such as a whole season, and must include any partition column.
    Without a key, the table is append-only. Once a partition has `compact_every` folders in one
    tier, they are compacted into one folder of the next, limiting read and write amplification.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, compact_every: int = 32
    ):
        if compact_every < 2:
            raise ValueError("compact_every must be at least 2")
        if spec.key and not set(spec.partition_by) <= set(spec.key):
            raise ValueError(
                f"the key of {spec.name} must include its partition column"
            )
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._compact_every = compact_every
        self._files = FileSystem(spark, root)
        self._manifests = ManifestStore(self._files, f"{self.path}/_committed")

    def next_version(self) -> int:
        return self._manifests.latest().get("version", -1) + 1

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        If `near` is given, only rows that share a partition column value with it are guaranteed to
        be returned. Other partitions are pruned, and files are skipped based on their statistics.
        """
        manifest = self._manifests.latest(before)
        folders, range_filter = manifest.get("folders", {}), lit(True)
        if near is not None and folders:
            partitions, range_filter = self._footprint(near, self._ranges(manifest))
            folders = {
                name: entries for name, entries in folders.items() if name in partitions
            }
        return self._visible(self._newest(folders, range_filter))

    def read_version(self, version: int) -> DataFrame:
        """Read the rows committed in a single version."""
        manifest = self._manifests.latest(version + 1)
        added = manifest["added"] if manifest.get("version") == version else {}
        return self._visible(self._scan(added))

    def changed_keys(self, before: int, other_before: int) -> DataFrame:
        """Return a superset of the keys that changed between the snapshots before two versions.

        Reads only the key columns, and only from folders that the two snapshots do not share.
        """
        left, right = (
            self._manifests.latest(version).get("folders", {})
            for version in (before, other_before)
        )
        changed_folders = {}
        for name in left.keys() | right.keys():
            left_set, right_set = (
                {*map(tuple, state.get(name, []))} for state in (left, right)
            )
            changed_folders[name] = sorted(left_set ^ right_set)
        return self._scan(changed_folders).select(*self.spec.key).distinct()

    def commit(
        self,
        version: int,
        df: DataFrame,
        cleared: DataFrame | None = None,
        rollback_from: int | None = None,
    ) -> None:
        """Commit `df` as `version`, unless that version or a later one is already committed.

        Earlier rows for the keys in `cleared` are deleted even if `df` does not replace them. If
        `rollback_from` is given, the change is applied to the snapshot preceding that version.
        """
        manifest = self._manifests.latest()
        if version <= manifest.get("version", -1):
            return
        if rollback_from is not None and rollback_from <= manifest.get("version", -1):
            manifest = self._manifests.latest(rollback_from)
        changes = [conform_to_schema(df, self.spec).withColumn("_cleared", lit(False))]
        if cleared is not None and manifest:
            changes.append(cleared.select(*self.spec.key, lit(True).alias("_cleared")))
        versioned_df = union_by_name(changes).withColumn(
            "_version", lit(version).cast("long")
        )

        ranges = self._ranges(manifest)
        added = self._write(versioned_df, version, ranges)
        folders = manifest.get("folders", {})
        folders |= {
            name: [*folders.get(name, []), *entries] for name, entries in added.items()
        }
        ranges = self._split(folders, added, version, ranges)
        self._compact(folders, version, ranges)
        self._manifests.add(
            {"version": version, "ranges": ranges, "added": added, "folders": folders}
        )

    def _ranges(self, manifest: dict) -> KeyRanges:
        if manifest and self._has_ranges() and "ranges" not in manifest:
            raise ValueError(
                f"{self.path} is not partitioned by key ranges; build it again"
            )
        return KeyRanges(*manifest.get("ranges", ([0], [])))

    def _partition(self, ranges: KeyRanges) -> Column:
        (column,) = self.spec.partition_by
        if self._has_ranges():
            return ranges.number_of(column, self.spec.types[column])
        return expr(f"coalesce(unix_micros({column}) div {_WEEK_MICROS}, 0)")

    def _has_ranges(self) -> bool:
        return any(
            self.spec.types[column] != "timestamp" for column in self.spec.partition_by
        )

    def _footprint(self, df: DataFrame, ranges: KeyRanges) -> tuple[set[str], Column]:
        """Return the partitions that `df` touches and a min/max filter on the partition column."""
        (name,) = self.spec.partition_by
        column = col(name)
        is_timestamp = not self._has_ranges()
        value = unix_micros(column) if is_timestamp else column
        parts, *bounds = df.agg(
            collect_set(self._partition(ranges)), F.min(value), F.max(value)
        ).first()
        bounds = [
            timestamp_micros(lit(x).cast("long")) if is_timestamp else x for x in bounds
        ]
        return {f"_part={part}" for part in parts}, column.between(
            *bounds
        ) | column.isNull()

    def _split(
        self, folders: dict[str, list], added: _Folders, version: int, ranges: KeyRanges
    ) -> KeyRanges:
        """Split oversized ranges in `added` into half-full ranges, updating `folders` in place."""
        limit = int(self.spark.conf.get(RANGE_ROWS_SETTING, str(DEFAULT_RANGE_ROWS)))

        def needs_split(name: str) -> bool:
            # A single key cannot be split, so a range that started oversized must double first.
            base, *deltas = [row_count for _, _, row_count in folders[name]]
            return base + sum(deltas) > (2 * base if deltas and base > limit else limit)

        to_split = {
            name: folders[name]
            for name in added
            if self._has_ranges() and needs_split(name)
        }
        if not to_split:
            return ranges
        live_df = self._newest(to_split, lit(True)).filter(~col("_cleared"))
        keys = find_split_keys(
            live_df, self._partition(ranges), *self.spec.partition_by, -(-limit // 2)
        )
        ranges = ranges.split_at(keys)
        for name in to_split:
            del folders[name]
        folders |= self._write(live_df, version, ranges)
        return ranges

    def _compact(
        self, folders: dict[str, list], version: int, ranges: KeyRanges
    ) -> None:
        """Compact full tiers, updating `folders` in place. Other partitions are not rewritten."""
        count = self._compact_every
        while to_compact := {
            name: entries[-count:]
            for name, entries in folders.items()
            if len(entries) >= count and entries[-count][1] == entries[-1][1]
        }:
            compacted = self._write(
                self._newest(to_compact, lit(True)), version, ranges
            )
            for name, [(folder, _, size)] in compacted.items():
                folders[name] = [
                    *folders[name][:-count],
                    (folder, to_compact[name][-1][1] + 1, size),
                ]

    def _write(self, df: DataFrame, version: int, ranges: KeyRanges) -> _Folders:
        """Write `df` to a new folder. Only key ranges need row counts; other layouts report 0."""
        folder = f"{version:012d}-{uuid.uuid4().hex}"
        path = f"{self.path}/{folder}"
        if not self.spec.partition_by:
            df.write.parquet(path)
            return {_UNPARTITIONED: [(folder, 0, 0)]}
        part_df = df.withColumn("_part", self._partition(ranges)).hint(
            "rebalance", "_part"
        )
        sorted_df = part_df.sortWithinPartitions("_part", *self.spec.partition_by)
        sorted_df.write.parquet(path, partitionBy="_part")
        row_counts = {name: 0 for name in self._files.names(path) if "=" in name}
        if row_counts and self._has_ranges():
            count_df = (
                self.spark.read.schema(part_df.schema)
                .parquet(path)
                .groupBy("_part")
                .count()
            )
            row_counts = {f"_part={part}": count for part, count in count_df.collect()}
        return {name: [(folder, 0, count)] for name, count in row_counts.items()}

    def _newest(self, folders: _Folders, range_filter: Column) -> DataFrame:
        """Return each key's latest rows. Only deltas are aggregated; the base is just filtered."""
        df = self._scan(folders).filter(range_filter)
        deltas = {name: entries[1:] for name, entries in folders.items() if entries[1:]}
        if not (self.spec.key and deltas):
            return df
        keys = [col(key).alias(f"_new_{key}") for key in self.spec.key]
        changes_df = self._scan(deltas).filter(range_filter)
        latest_versions = changes_df.groupBy(*keys).agg(
            F.max("_version").alias("_new_version")
        )
        key_conditions = [
            col(key).eqNullSafe(col(f"_new_{key}")) for key in self.spec.key
        ]
        is_superseded = col("_version") < col("_new_version")
        return df.join(latest_versions, [*key_conditions, is_superseded], "left_anti")

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_cleared")).select(self.spec.columns)

    def _scan(self, folders: _Folders) -> DataFrame:
        schema = f"{self.spec.schema}, _cleared boolean, _version bigint"
        paths = [
            f"{self.path}/{folder}/{name}"
            for name, entries in folders.items()
            for folder, *_ in entries
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)
