import os

import pytest

from routepulse.session import build_session
from routepulse.sources.warehouse import Warehouse
from tests import awkward_feed
from tests.builders import write_exports

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler is not worth its overhead on inputs this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a zone with a half-hour offset and its own DST transition to catch any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("routepulse-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


def _shared_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_exports():
    return _shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def exports():
    """Return the path to 2.5 days of feed data spanning a DST transition."""
    return _shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_exports():
    return _shared_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_exports(tmp_path_factory):
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **awkward_feed.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("empty"))
