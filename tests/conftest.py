"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from forecourt.session import build_session
from forecourt.sources.tables import SCHEMAS
from tests.builders import append_to_table
from tests.odd_tables import make_edge_case_tables

# Reduce setup overhead, which dominates the suite's thousands of tiny jobs. None of these settings affect query plans.
TEST_SPARK_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a time zone far from UTC, to catch results that depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("tests", "local[*]", settings | TEST_SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Provide a function that overrides session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Provide a sample dataset of about 2,500 raw rows."""
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Provide a sample dataset of about 25,000 raw rows, enough to evaluate a model."""
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide synthetic edge-case tables with nulls, duplicates, ties, skewed keys and boundary values."""
    folder = tmp_path_factory.mktemp("odd")
    for table, rows in make_edge_case_tables().items():
        append_to_table(folder, table, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide a directory of empty tables."""
    folder = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_to_table(folder, table, [])
    return str(folder)


@pytest.fixture(params=["small", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the datasets that every query must handle correctly."""
    return request.getfixturevalue(f"{request.param}_dir")
