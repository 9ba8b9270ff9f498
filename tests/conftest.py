"""Shared fixtures for the Spark session and the sample tables."""

import os
from pathlib import Path

import pytest

from holdfast.session import build_session
from tests.odd_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Build a session that uses a non-UTC time zone and retries a failed task once, as a cluster might."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    """Return the path to a dataset of a few hundred accounts."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def tables():
    """Return the path to a dataset of a few thousand accounts, enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory):
    """Write a copy of the small tables with nulls, duplicates, malformed values and hot keys added."""
    return write_dirty_tables(small_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span multiple tasks even in small shuffles."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
