"""Shared fixtures: the Spark session, test data directories and config overrides."""

import pytest

from gavelmart.operators.skew import HOT_KEY_SETTING
from gavelmart.session import build_session, temporary_settings
from gavelmart.sources.keyed import RANGE_BYTES_SETTING
from tests import rough_tables
from tests.support import DATA_ROOT


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving exposes expressions that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return rough_tables.write(tmp_path_factory.mktemp("rough"), seed=1)


@pytest.fixture
def sample_dir() -> str:
    return str(DATA_ROOT / "sf0.001")


@pytest.fixture
def larger_dir() -> str:
    return str(DATA_ROOT / "sf0.01")


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def splitting(spark):
    """Lower the hot key threshold so that even small tables are split into segments."""
    with temporary_settings(spark, {HOT_KEY_SETTING: "40"}):
        yield


@pytest.fixture
def skipping(monkeypatch):
    """Enable data skipping on a batch's key ranges even for small stored tables."""
    monkeypatch.setattr("gavelmart.operators.keys._WORTH_SKIPPING_BYTES", 0)


@pytest.fixture
def narrow_ranges(spark):
    """Lower the key range size so that even small keyed tables have several partitions."""
    with temporary_settings(spark, {RANGE_BYTES_SETTING: "2000"}):
        yield


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")
