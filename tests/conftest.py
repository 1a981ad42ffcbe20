"""Fixtures for the shared Spark session, sample tables, and a fresh workspace per test."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from iocflow.session import SESSION_SETTINGS
from iocflow.workspace import Workspace
from tests.odd_tables import write_fuzzed_tables
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    tables = InputTables(spark, tmp_path_factory.mktemp("odd"))
    write_fuzzed_tables(tables)
    return tables.path


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return InputTables(spark, tmp_path_factory.mktemp("empty")).with_all().path


@pytest.fixture
def tables(spark, tmp_path):
    return InputTables(spark, tmp_path / "data")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace.at(spark, tmp_path / "workspace")


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
