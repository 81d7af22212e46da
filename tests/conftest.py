from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

from fleetcast.session import SESSION_SETTINGS
from tests import awkward_fleet


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        help="run the query tests on this folder instead of the awkward fleet",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = SESSION_SETTINGS | {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST to check that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    """Return the dataset directory for end-to-end query tests."""
    if custom_dir := request.config.getoption("--dataset", None):
        return custom_dir
    output_dir = tmp_path_factory.mktemp("fleet")
    awkward_fleet.build_edge_case_dataset(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001", output_dir
    )
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection
