import os
import uuid

import pytest
from pyspark.sql import SparkSession

from scenelake.session import configure_session
from scenelake.sources.lake import Lake
from tests.bruteforce.tables import ReferenceTables


def pytest_addoption(parser):
    parser.addoption(
        "--data-folder",
        default="sf0.01",
        help="data folder for the plan tests, relative to TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure_session(session)


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--data-folder")
    )


@pytest.fixture(scope="session")
def tables(data_dir):
    return ReferenceTables(data_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "lake"))


@pytest.fixture
def session_conf(spark):
    """Yield a function that overrides the shared SparkSession's config, and restore the config on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
