import os
from contextlib import contextmanager

import pytest

from lapledger import build_session
from lapledger.runtime import SLICE_ROWS_SETTING
from tests.awkward import EdgeCaseTableGenerator
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    # Results must not depend on the session time zone, so the tests use an unusual one.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(seed=2).all()
    )


@pytest.fixture(scope="session")
def as_if_huge(spark):
    """Return a context manager that forces large-input code paths: slicing, salting, shuffle joins."""
    settings = {SLICE_ROWS_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}

    @contextmanager
    def override_settings():
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in settings:
                spark.conf.unset(key)

    return override_settings
