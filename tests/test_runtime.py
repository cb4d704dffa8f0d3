"""Tests for staging intermediate results, with stubs for sessions that tests cannot start."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lapledger.runtime import IterationScope, run_concurrently, get_shared_folder, stage


def session(master, **settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    cluster = session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(cluster) == "hdfs:///shared"
    assert cluster.sparkContext.getCheckpointDir() == "hdfs:///shared/"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session(master))


def test_local_session_reuses_shared_folder():
    local = session("local[4]")
    assert get_shared_folder(local) == get_shared_folder(local)


def test_staged_rows_are_read_from_shared_folder(spark):
    staged_df = stage(spark.range(3))
    assert staged_df.count() == 3
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def get_staging_folder(staged_df):
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


def test_iteration_scope_retains_only_input_and_last_step(spark):
    df = stage(spark.range(3))
    scope = IterationScope(spark)
    folders = [get_staging_folder(df)]
    for _ in range(4):
        with scope.step():
            df = stage(df.selectExpr("id + 1 AS id"))
        folders.append(get_staging_folder(df))
    assert [folder.exists() for folder in folders] == [True, False, False, False, True]
    assert sorted(row.id for row in df.collect()) == [4, 5, 6]


def test_iteration_scope_skips_cleanup_on_failure_and_for_other_threads(spark):
    scope = IterationScope(spark)
    with scope.step():
        main_thread_df = stage(spark.range(3))
        (other_thread_df,) = run_concurrently(spark, lambda: stage(spark.range(2)))
    with pytest.raises(ZeroDivisionError), scope.step():
        raise ZeroDivisionError
    assert main_thread_df.count() == 3
    with scope.step():
        stage(main_thread_df)
    assert (
        not get_staging_folder(main_thread_df).exists() and other_thread_df.count() == 2
    )
