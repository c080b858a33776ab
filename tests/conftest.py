from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cairnway.session import build_session
from tests.support import limits


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Allow extra stage retries: one test repeatedly simulates shuffle data loss.
        "spark.stage.maxConsecutiveAttempts": "50",
        # Use a large, half-hour UTC offset to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("cairnway-tests", master="local[*]", settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["small_input", "large_input"])
def strategy(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test with default thresholds, then with low ones that force the large-input code paths."""
    low_thresholds = {
        "broadcast_bytes": -1,
        "hot_key_rows": 2,
        "block_rows": 16,
        "long_file_bytes": 0,
    }
    with limits(spark, **(low_thresholds if request.param == "large_input" else {})):
        yield request.param
