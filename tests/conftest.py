"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.odd_market import write_empty_market, write_edge_case_market
from tests.support import LARGE_INPUT_CONF
from tickwatch.session import build_session, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["small", "huge"])
def either_scale(request, spark):
    """Run a test twice: with the query plans for small inputs and with those for large, skewed inputs."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture(scope="session")
def market():
    """Return the path to a dataset with a few weeks of realistic market data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def busy_market():
    """Return the path to the `market` dataset scaled to ten times the rows."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory):
    """Return the path to a small dataset with ties, duplicates, boundary values and dirty data."""
    return write_edge_case_market(tmp_path_factory.mktemp("odd-market"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    """Return the path to a dataset whose tables are empty."""
    return write_empty_market(tmp_path_factory.mktemp("empty-market"))
