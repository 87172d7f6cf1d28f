import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_table
from tidemark.runtime import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start outside the checkout so that workers cannot import the package, as on a real cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = start_session("tidemark-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span many partitions, like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture(scope="session")
def market_dir() -> str:
    """Path to a synthetic market dataset with about 50 tickers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_market_dir() -> str:
    """Path to a synthetic market dataset with about 400 tickers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
