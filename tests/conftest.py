"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import AT_SCALE_CONF, settings, write_tables
from wardbook.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession tuned for thousands of tiny stages."""
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by table name."""
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, awkward_rows) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture
def at_scale(spark):
    """Force jobs to use the query plans for very large inputs."""
    with settings(spark, AT_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_plan(request, spark):
    """Parametrize a test over the query plans for small and very large inputs."""
    with settings(spark, AT_SCALE_CONF if request.param == "at_scale" else {}):
        yield
