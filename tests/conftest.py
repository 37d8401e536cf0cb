"""Shared fixtures for the Spark session and the input feed directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_feeds import generate_dirty_feeds
from tests.support import write_feeds
from tillworks.session import build_session
from tillworks.warehouse.tables import Warehouse

# Tests are too short for the JVM's optimising JIT compiler to be worth its overhead.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "tillworks-tests",
        {
            # Retry failed tasks once to mimic task retries on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to one year of feeds with about 6,000 POS line items."""
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def year() -> str:
    """Path to one year of feeds with about 60,000 POS line items, enough to evaluate a model."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small feeds made up almost entirely of dirty data."""
    return write_feeds(tmp_path_factory.mktemp("odd"), generate_dirty_feeds())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to feeds with no rows."""
    return write_feeds(tmp_path_factory.mktemp("empty"), {})
