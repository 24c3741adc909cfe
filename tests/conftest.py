"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from leafline.session import get_session
from tests import odd_landing
from tests.compare import DuckDbReference


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test queries are too short-lived to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample landing tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small landing tables covering the edge cases the data model allows."""
    return odd_landing.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def sample_sql(sample_dir) -> DuckDbReference:
    return DuckDbReference(sample_dir)


@pytest.fixture(scope="session")
def odd_sql(odd_dir) -> DuckDbReference:
    return DuckDbReference(odd_dir)


@pytest.fixture(scope="session", params=["odd", "sample"])
def sql(request) -> DuckDbReference:
    """DuckDB reference, parametrised over the edge-case and sample datasets."""
    return request.getfixturevalue(f"{request.param}_sql")
