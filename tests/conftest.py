"""Fixtures shared by all tests."""

import os

import pytest

from channelbook.session import start_session
from tests.shop_data import generate_messy_tables, write_inputs
from tests.worked import InputBuilder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Path to a sample dataset large enough to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Directory of small tables containing edge-case rows."""
    return write_inputs(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def books(tmp_path):
    """Input directory builder for tests with hand-computed expected results."""
    return InputBuilder(tmp_path / "books")
