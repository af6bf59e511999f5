"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.sessions import CLUSTER_LIKE_CONF, start_test_session, with_settings
from tests.tables import ALL_INPUTS, make_edge_case_tables, write_tables
from tillhouse.sources.lake import Lake


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_test_session()


@pytest.fixture
def cluster_like(spark) -> Iterator[None]:
    """Configure Spark so small inputs exercise code paths normally used only for large tables."""
    with with_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=2
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in ALL_INPUTS}
    )


@pytest.fixture
def target(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "target"))
