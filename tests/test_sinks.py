from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    inline,
    least,
    lit,
    struct,
    when,
)

from lapledger.schemas import TableSpec
from lapledger.sinks.parquet import ParquetTable, replace_folder
from lapledger.sinks.versioned import RANGE_ROWS_SETTING, VersionedTable
from lapledger.streaming.arrivals import deduplicate_batch
from tests.compare import collect_sorted_rows
from tests.tables import START

NAMES = TableSpec(
    "names", "code string, name string", key=("code",), required=("code", "name")
)


@pytest.fixture
def names(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NAMES.schema)


@pytest.fixture
def range_rows(spark):
    yield lambda num_rows: spark.conf.set(RANGE_ROWS_SETTING, num_rows)
    spark.conf.unset(RANGE_ROWS_SETTING)


def count_scanned_folders(table):
    return len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()})


def inject_failure(df):
    return df.filter(assert_true(col("code") != "B").isNull())


def test_insert_new_skips_existing_keys(spark, names, tmp_path):
    table = ParquetTable(spark, str(tmp_path), NAMES)
    assert table.read().dtypes == [("code", "string"), ("name", "string")]
    assert table.insert_new(names(("A", "first"))) == 1
    assert table.insert_new(names(("A", "second"), ("B", "new"))) == 1
    assert collect_sorted_rows(table.read()) == [("A", "first"), ("B", "new")]


def test_create_rejects_schema_mismatch(spark, tmp_path):
    for _ in range(2):
        ParquetTable(spark, str(tmp_path), NAMES).create()
    with pytest.raises(ValueError, match="holds"):
        ParquetTable(spark, str(tmp_path), replace(NAMES, schema="code int")).create()


def test_failed_overwrite_preserves_existing_data(spark, names, tmp_path):
    replace_folder(names(("A", "old")), str(tmp_path), "names")
    with pytest.raises(PySparkException):
        replace_folder(
            inject_failure(names(("A", "new"), ("B", "new"))), str(tmp_path), "names"
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "names"))) == [
        ("A", "old")
    ]


@pytest.mark.parametrize(("compact_every", "folders"), [(3, 2), (32, 4)])
def test_commit_upserts_and_deletes_by_key(
    spark, names, tmp_path, compact_every, folders
):
    table = VersionedTable(spark, str(tmp_path), NAMES, compact_every)
    table.commit(0, names(("A", "1"), ("A", "2"), ("B", "3"), (None, "4")))
    table.commit(1, names(("A", "5"), (None, "6")))
    table.commit(2, names(("C", "7")), cleared=names(("B", ""), ("C", "")))
    table.commit(2, names(("C", "delivered again")))
    table.commit(3, names(("B", "8")))

    assert collect_sorted_rows(table.read()) == [
        (None, "6"),
        ("A", "5"),
        ("B", "8"),
        ("C", "7"),
    ]
    assert collect_sorted_rows(table.read(before=3)) == [
        (None, "6"),
        ("A", "5"),
        ("C", "7"),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [
        (None, "6"),
        ("A", "5"),
        ("B", "3"),
    ]
    assert collect_sorted_rows(table.read_version(2)) == [("C", "7")]
    assert count_scanned_folders(table) == folders


def test_appends_are_compacted_in_tiers(spark, names, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), replace(NAMES, key=()), compact_every=2
    )
    rows = [("A", str(version)) for version in range(7)]
    for version, row in enumerate(rows):
        table.commit(version, names(row))
    assert collect_sorted_rows(table.read()) == rows
    assert collect_sorted_rows(table.read(before=3)) == rows[:3]
    assert count_scanned_folders(table) == 3


def test_late_row_reads_and_rewrites_only_its_weekly_partition(spark, tmp_path):
    spec = TableSpec(
        "seen", "seq bigint, recorded_at timestamp", partition_by=("recorded_at",)
    )
    table = VersionedTable(spark, str(tmp_path), spec)

    def make_updates(*rows):
        structs = [
            struct(lit(seq), lit(START + timedelta(weeks=week))) for seq, week in rows
        ]
        single_row_df = spark.range(1, numPartitions=1)
        return single_row_df.select(inline(array(*structs))).toDF(*spec.columns)

    table.commit(0, make_updates(*[(-week, week) for week in range(10)]))
    partitions = sorted(path.name for path in tmp_path.glob("seen/*/_part=*"))
    for version in range(1, 35):
        table.commit(version, make_updates((version, 9)))

    new_df = deduplicate_batch(
        make_updates((-1, 1), (99, 1), (34, 9), (35, 9)), table, 35, ["seq"]
    )
    assert sorted(row.seq for row in new_df.collect()) == [35, 99]
    assert (
        sorted(path.split("/")[-2] for path in new_df.inputFiles())
        == [partitions[1]] + [partitions[9]] * 4
    )
    table.commit(35, new_df)
    write_counts = [len(list(tmp_path.glob(f"seen/*/{week}"))) for week in partitions]
    assert write_counts == [1, 2, 1, 1, 1, 1, 1, 1, 1, 37]
    assert table.read().count() == 46


def test_range_partitions_are_read_and_compacted_independently(
    spark, names, range_rows, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), replace(NAMES, partition_by=("code",)), 2
    )
    range_rows(1)
    table.commit(0, names(("A", "first"), ("B", "idle")))
    range_rows(100)
    table.commit(99, names(("A", "second")))
    table.commit(100, names(("A", "third")))
    table.commit(101, names(("A", "fourth")))
    # These two versions are compacted while the rows they delete are still in an older tier.
    table.commit(20_000, names(("A", "fifth")))
    table.commit(20_001, names(), cleared=names(("A", "")))

    assert collect_sorted_rows(table.read()) == [("B", "idle")]
    assert collect_sorted_rows(table.read(before=20_000, near=names(("A", "")))) == [
        ("A", "fourth")
    ]
    assert collect_sorted_rows(table.read(before=100)) == [
        ("A", "second"),
        ("B", "idle"),
    ]
    (unchanged_file,) = table.read(near=names(("B", ""))).inputFiles()
    assert "/000000000000-" in unchanged_file


def test_batch_with_new_and_old_keys_prunes_unrelated_partitions(
    spark, range_rows, tmp_path
):
    spec = TableSpec("laps", "id bigint, lap int", key=("id",), partition_by=("id",))
    table = VersionedTable(spark, str(tmp_path), spec)
    range_rows(600)
    for version in range(5):
        table.commit(version, spark.range(1_000 * version, 1_000 * (version + 1)))
    files_before = set(table.read().inputFiles())

    batch = spark.range(5_000, 5_200).union(spark.range(7, 8)).withColumn("lap", lit(2))
    scanned_files = table.read(near=batch).inputFiles()
    assert len(scanned_files) == 2 and spark.read.parquet(*scanned_files).count() <= 600
    table.commit(5, batch)
    files_after = set(table.read().inputFiles())
    assert files_before < files_after and len(files_after - files_before) == 2
    expected = [(key, 2 if key == 7 or key >= 5_000 else None) for key in range(5_200)]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(before=2, near=batch).filter("id = 7")) == [
        (7, None)
    ]


def test_skewed_key_is_not_rewritten_on_every_commit(spark, range_rows, tmp_path):
    spec = TableSpec("laps", "session bigint, id bigint", partition_by=("session",))
    table = VersionedTable(spark, str(tmp_path), spec)
    range_rows(10)
    session = when(col("id") >= 3, least("id", lit(5)))
    table.commit(0, spark.range(50).withColumn("session", session))
    for version in (1, 2):
        table.commit(version, spark.range(1).withColumn("session", lit(5)))
    file_versions = sorted(
        int(path.split("/")[-3][:12]) for path in table.read().inputFiles()
    )
    assert file_versions == [0, 0, 1, 2]
    assert collect_sorted_rows(table.read().groupBy("session").count()) == [
        (None, 3),
        (3, 1),
        (4, 1),
        (5, 47),
    ]
    assert table.read(near=table.read().filter("session IS NULL")).count() == 3


def test_failed_commit_is_not_visible_and_can_be_retried(spark, names, tmp_path):
    table = VersionedTable(spark, str(tmp_path), NAMES)
    df = names(("A", "1"), ("B", "2"))
    with pytest.raises(PySparkException):
        table.commit(0, inject_failure(df))
    assert collect_sorted_rows(table.read()) == []
    table.commit(0, df)
    assert collect_sorted_rows(table.read()) == [("A", "1"), ("B", "2")]
