"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the folder of sample data sets."""

import os
from pathlib import Path

import pytest

from faregate.session import build_session, session_settings
from faregate.sources.tables import scratch_table_name
from tests.awkward import write_edge_case_data_set


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={base_dir / 'derby.log'}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_data_set(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case data sets."""
    return request.getfixturevalue(
        "data_dir" if request.param == "sample" else "awkward_dir"
    )


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def table_name(spark):
    return scratch_table_name(spark, "ridership")
