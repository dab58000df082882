"""Shared fixtures for the Spark session and input folders."""

from __future__ import annotations

import os
from functools import cache

import pytest

from daymark.plans.context import JobContext
from daymark.queries import query_functions
from daymark.session import build_session
from tests.builders import NOW, write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with a time zone deliberately far from UTC, to catch results that depend on it."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory):
    """Map dataset names to input folders: sample tables at two scale factors, plus handwritten edge cases."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )
    return {
        "small": f"{data_dir}/sf0.001",
        "medium": f"{data_dir}/sf0.01",
        "odd": edge_case_dir,
    }


@pytest.fixture(scope="session")
def result_of(spark, folders):
    """Return a cached function that runs a registered query on a named dataset and returns an Arrow table."""
    return cache(
        lambda name, dataset: query_functions()[name](spark, folders[dataset]).toArrow()
    )


@pytest.fixture
def job_context(spark, tmp_path):
    """Return a factory that appends to the test's input tables and reopens its output folder, simulating a restart."""

    def make_context(now=NOW, **tables):
        return JobContext(
            spark,
            write_tables(tmp_path / "input", **tables),
            str(tmp_path / "output"),
            now,
        )

    return make_context


@pytest.fixture
def many_partitions(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small inputs behave like large ones."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)
