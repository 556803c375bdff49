import os
from pathlib import Path

import pytest

from swipeworks.session import build_session
from swipeworks.sources.warehouse import Warehouse
from tests import odd_tables
from tests.support import STRESS_SETTINGS, settings, write_extracts


def _data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A time zone with DST exposes any accidental use of timezone-aware timestamps.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return _data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("odd"), **odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def cramped(spark):
    with settings(spark, STRESS_SETTINGS):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def either_route(request, spark):
    with settings(spark, STRESS_SETTINGS if request.param == "cramped" else {}):
        yield
