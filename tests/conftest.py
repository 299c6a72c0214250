import os
from pathlib import Path

import pytest

from cargoloom.operators.skew import BROADCAST_LIMIT
from cargoloom.session import build_session
from cargoloom.sinks.relational import open_serving_database
from cargoloom.sinks.warehouse import Warehouse
from cargoloom.streaming.runner import Run
from tests.builders import scripted_topic


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession whose time zone has a large, half-hour UTC offset to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, warehouse, tmp_path) -> Run:
    """Create a Run with an empty scripted topic and an empty warehouse."""
    return Run(scripted_topic(spark, tmp_path / "topic"), warehouse)


@pytest.fixture
def database(spark):
    """Yield a relational database embedded in the Spark session's process."""
    with open_serving_database(spark) as db:
        yield db


@pytest.fixture(params=["broadcast", "salted"])
def join_strategy(request, setting) -> str:
    """Run a test twice: once with broadcast joins, and once with broadcasting disabled to force salted joins."""
    if request.param == "salted":
        setting(BROADCAST_LIMIT, -1)
    return request.param


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def override_setting(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_setting
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
