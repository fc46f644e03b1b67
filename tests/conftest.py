"""Shared fixtures for the SparkSession and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest

from tablecraft.scratch import SHARED_FOLDER_SETTING
from tablecraft.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tablecraft-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Keep small datasets in multiple partitions to exercise cross-partition merge logic.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Tests read stage metrics, which Spark would otherwise evict in a long session.
            "spark.ui.retainedStages": "1000000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables, each with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write edge-case tables of a few hundred rows each and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request, spark) -> Iterator[str]:
    """Run on sample data with small-scale query plans and edge-case data with large-scale plans."""
    default_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    with settings(
        spark, default_conf if request.param == "sample_dir" else LARGE_SCALE_CONF
    ):
        yield request.getfixturevalue(request.param)
