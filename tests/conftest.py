"""Shared fixtures: a local Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from tests.helpers import TableFolder
from tickloom.operators.series import MAX_ROWS_SETTING
from tickloom.session import create_session_builder

# Pickle by value so Python workers can load test-defined strategies from any working directory.
cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session that uses a DST time zone to catch time-zone-dependent results."""
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Tests read stage metrics, and Spark evicts skipped stages first, even recent ones.
        .config("spark.ui.retainedStages", "100000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def tables(spark, tmp_path) -> TableFolder:
    """Return a directory of empty input tables for the test to populate."""
    return TableFolder(spark, tmp_path / "tables")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def cut_series(spark) -> Iterator:
    """Yield a function that sets the row limit above which a series is split into blocks."""
    yield lambda max_rows: spark.conf.set(MAX_ROWS_SETTING, str(max_rows))
    spark.conf.unset(MAX_ROWS_SETTING)
