from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import settings
from tests.odd_tables import write_edge_case_tables
from touchline.operators import ordered
from touchline.scratch import checkpoint
from touchline.session import build_session

# Tuned for thousands of tiny jobs: disable the optimizing JIT compiler and use a fixed-size heap.
_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms4g -Xmn512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Deliberately far from UTC: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset with one league and its friendlies."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a dataset with ten leagues, large enough for model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to small edge-case tables with many ties, nulls, duplicates and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def module_results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> dict[tuple, Future]:
    """Run a module's selected test queries concurrently, since one query leaves cores idle."""
    cases = {
        (
            item.callspec.params["query"],
            request.getfixturevalue(item.callspec.params["data_dir"]),
        )
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    }

    def run_query(
        query: Callable[[SparkSession, str], DataFrame], input_dir: str
    ) -> DataFrame:
        return checkpoint(query(spark, input_dir))

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {case: pool.submit(run_query, *case) for case in cases}


@pytest.fixture
def result(
    query: Callable, data_dir: str, module_results: dict[tuple, Future]
) -> DataFrame:
    """Return the precomputed result of the test's ``query`` on its ``data_dir``."""
    return module_results[query, data_dir].result()


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Simulate large inputs by lowering window row limits and disabling partition coalescing."""
    monkeypatch.setattr(ordered, "_WINDOW_ROWS", 10)
    monkeypatch.setattr(ordered, "_BLOCK_ROWS", 4)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
