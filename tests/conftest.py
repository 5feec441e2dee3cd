"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lapwright.operators.ordering import TASK_ROWS_SETTING
from lapwright.session import start_session
from tests.odd_rows import write_tables_with_edge_cases
from tests.support import connect_duckdb


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run thousands of tiny jobs, for which the JVM's optimising compiler never pays off.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = start_session(
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.ui.showConsoleProgress", "false")
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """Return a directory containing the smallest set of source tables, with edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables_with_edge_cases(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(odd_dir):
    return connect_duckdb(odd_dir)


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    overridden_keys = []

    def set_conf(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_tasks(settings):
    """Treat every group of more than ten rows as too large for one task."""
    settings({TASK_ROWS_SETTING: "10"})
