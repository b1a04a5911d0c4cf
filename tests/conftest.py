import os
from pathlib import Path

import pytest

from tests.exports import generate_edge_case_tables, write_export
from tests.settings import LARGE_DATA_CONF, DST_TIMEZONE_CONF, applied
from wardlens.session import session_builder
from wardlens.sources.warehouse import Warehouse


def pytest_sessionstart(session):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("wardlens-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def as_if_large(spark):
    with applied(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def daylight_saving(spark):
    with applied(spark, DST_TIMEZONE_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_export(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_export(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"))
