"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from wakeledger.operators.skew import HOT_KEY_MIN_ROWS_CONF
from wakeledger.session import get_session
from wakeledger.sources.warehouse import Warehouse

# Force a few dozen rows through the code paths meant for data too large for one task.
LARGE_DATA_CONF = {
    HOT_KEY_MIN_ROWS_CONF: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Thousands of tiny jobs generate a lot of code that barely runs, so favor fast JIT compilation.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    return get_session("local[*]", conf)


@pytest.fixture
def large(spark: SparkSession) -> Iterator[None]:
    """Configure the session to use the large-data code paths."""
    for key, value in LARGE_DATA_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default config and with the large-data config."""
    if request.param == "large":
        request.getfixturevalue("large")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    """Return the path to the sample tables with about ten vessels."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to the sample tables with about a hundred vessels."""
    return _sample_folder("sf0.01")


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
