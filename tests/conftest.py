from __future__ import annotations

import os

import pytest

from linkflow.session import build_session
from tests.support import LARGE_INPUT_CONFIG, settings

LOCAL_SESSION_CONFIG = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("linkflow tests", LOCAL_SESSION_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def two_partitions(spark):
    """Use two shuffle partitions, for tests dominated by task and state store startup time."""
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONFIG):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request, spark):
    """Run the test once with the small-input plans and once with the large-input plans."""
    with settings(spark, LARGE_INPUT_CONFIG if request.param == "large" else {}):
        yield
