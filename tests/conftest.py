import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderlens.sources import tables
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and an unusual time zone, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def database(spark):
    return tables.create_temp_database(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty except the saved slicer selections."""
    only_selections = {"slicer_sets": awkward.tables()["slicer_sets"]}
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), only_selections)


@pytest.fixture
def data_dir(request):
    """Return the data directory fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)
