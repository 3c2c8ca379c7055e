"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from assaymill.operators.joins import HOT_KEY_ROWS_CONF
from assaymill.session import build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark) -> SparkSession:
    """Return a session with large-scale plans: no auto-broadcast and a five-row hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(HOT_KEY_ROWS_CONF, "5")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def any_scale(request) -> SparkSession:
    """Parametrize a test over the default and large-scale sessions."""
    return request.getfixturevalue(request.param)


def _test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"), **tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def degenerate_data(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("degenerate"), **tables.build_degenerate_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_data", "medium_data"])
def any_data(request) -> str:
    """Parametrize a test over the generated edge-case dataset and the provided medium dataset."""
    return request.getfixturevalue(request.param)
