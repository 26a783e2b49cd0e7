"""Shared Spark session and data set fixtures."""

import os
from pathlib import Path

import pytest

from aeroledger.session import build_session
from tests.support.awkward import write_awkward_tables
from tests.support.data import DataSet, write_tables

DEFAULT_DATA_SETS = "sf0.01,awkward"


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default=DEFAULT_DATA_SETS,
        help="comma-separated folders under TEST_DATA_DIR, or 'awkward', 'awkward-SEED' or 'empty', which are built",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        names = metafunc.config.getoption("--data-sets", DEFAULT_DATA_SETS).split(",")
        metafunc.parametrize("data", names, indirect=True, scope="session")


def get_data_set(name: str) -> DataSet:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return DataSet(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(autouse=True)
def settings_stay_as_they_are(request):
    """Assert that jobs leave the shared Spark session's configuration unchanged."""
    session = (
        request.getfixturevalue("spark") if "spark" in request.fixturenames else None
    )
    original_conf = session and session.conf.getAll
    yield
    assert (session and session.conf.getAll) == original_conf


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # The tests write thousands of tiny files, and checksum files would double that number.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    """Return the medium-sized sample data set."""
    return get_data_set("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Generate a small data set of edge cases."""
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory):
    """Provide each data set selected by --data-sets."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    if request.param.startswith("awkward-"):
        return write_awkward_tables(
            tmp_path_factory.mktemp("awkward"),
            seed=int(request.param.partition("-")[2]),
        )
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return get_data_set(request.param)
