"""Shared fixtures for the Spark session and export datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.dirty import DirtyDataGenerator
from tests.documents import write_tables
from tests.model.corpus import Corpus


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.caseSensitive", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the folder containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the sample tables at scale factor 0.01."""
    return Corpus(os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="session")
def dirty(tmp_path_factory):
    """Generate random tables with nulls, duplicates and malformed records."""
    return Corpus(
        write_tables(
            tmp_path_factory.mktemp("dirty"), **DirtyDataGenerator(21).tables()
        )
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Create empty input tables."""
    return Corpus(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
