"""Fixtures for the shared Spark session and the sample datasets under ``TEST_DATA_DIR``."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward import write_edge_case_tables
from voltsift.operators.joins import BROADCAST_LIMIT_SETTING
from voltsift.session import overridden, session_builder

# Tests run many tiny queries, so the overhead of the optimising JIT compiler (C2) outweighs its benefit.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session whose time zone has a large UTC offset and daylight saving, to expose time zone bugs."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _TEST_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path of the smallest sample with enough days of readings to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a callable that submits a function for each ``job`` in the module's selected tests and returns the futures.

    On small inputs, Spark scheduling overhead dominates, so running a few jobs concurrently is much faster.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    jobs = dict.fromkeys(
        test.callspec.params["job"] for test in tests if "job" in test.callspec.params
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield lambda func: {job: pool.submit(func, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test with both join strategies: broadcast (small fault log) and shuffle (too large to broadcast)."""
    with overridden(
        spark, {BROADCAST_LIMIT_SETTING: "-1"} if request.param == "shuffle" else {}
    ):
        yield request.param
