"""Shared pytest fixtures: Spark sessions and input datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import odd_network, tiny_feed
from tests.support import write_tables
from waystation import load_feed, local_session

# Test inputs are tiny, so code generation and adaptive re-planning would dominate the runtime.
FAST_STARTUP_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
        " -XX:MetaspaceSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark():
    # This time zone has a DST transition on 2025-03-09, which exposes any conversion of
    # wall-clock times.
    timezone_conf = {"spark.sql.session.timeZone": "America/Chicago"}
    session = local_session(4, "4g", FAST_STARTUP_CONF | timezone_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def compiling_spark(spark):
    """Session for the sample tables, with AQE and code generation enabled as in production."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "true")
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Path to sample tables with enough rows for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir() -> str:
    """Path to sample tables with enough routes and requests to distinguish gains from noise."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Path to a small synthetic network covering every kind of data quality issue."""
    return write_tables(tmp_path_factory.mktemp("odd-network"), odd_network.tables())


@pytest.fixture(scope="session")
def tiny_folder(tmp_path_factory) -> Path:
    return tiny_feed.write(tmp_path_factory.mktemp("tiny-feed"))


@pytest.fixture(scope="session")
def tiny(spark, tiny_folder):
    return load_feed(spark, tiny_folder)
