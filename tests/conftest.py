"""Shared fixtures for the Spark session and the input table directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakescout.session import build_session
from lakescout.sources.store import Store
from tests.awkward import write_edge_case_tables
from tests.building import SMALL_LIMITS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    scratch_dir = tmp_path_factory.getbasetemp() / "spark"
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[8,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(medium_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(medium_tables, output_dir)
    return output_dir


@pytest.fixture
def small_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    with settings(spark, SMALL_LIMITS):
        yield


@pytest.fixture(params=["plain", "awkward"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield sample data, or skewed null-heavy data with low thresholds and a non-UTC time zone."""
    if request.param == "plain":
        yield request.getfixturevalue("medium_tables")
    else:
        with settings(
            spark, SMALL_LIMITS | {"spark.sql.session.timeZone": "America/St_Johns"}
        ):
            yield request.getfixturevalue("awkward_tables")


@pytest.fixture
def store(spark: SparkSession, tmp_path: os.PathLike) -> Store:
    return Store(spark, os.path.join(tmp_path, "store"))
