"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from landbase.operators.skew import ROWS_PER_TASK_SETTING
from landbase.session import build_session
from tests.support import worked_example
from tests.support.awkward import generate_edge_case_tables
from tests.support.settings import spark_settings
from tests.support.tables import write_tables

# Test queries are too short-lived to benefit from the JVM's optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local Spark session with a large UTC offset, since results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "3",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the rows-per-task threshold so that small inputs trigger hot-key splitting."""
    with spark_settings(spark, {ROWS_PER_TASK_SETTING: "4"}):
        yield


@pytest.fixture(scope="session")
def sample_zone() -> str:
    """Return the path to a realistic dataset of about 4,000 parcels."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_zone() -> str:
    """Return the path to a realistic dataset of about 40,000 parcels, large enough for model evaluation."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_zone(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small dataset in which nearly every row is an edge case."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_zone(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_zone(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to the example registry whose expected results were calculated by hand."""
    layers = {
        "parcels": worked_example.PARCELS,
        "subparcels": worked_example.SUBPARCELS,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), **layers)


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample zone {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
