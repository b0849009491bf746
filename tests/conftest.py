"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.build import write_tables
from tests.compare import read_input_records
from tests.odd_rows import EDGE_CASE_ROWS
from wardlight.plans.catalog import QUERIES
from wardlight.sources.tables import SCHEMAS


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR on which queries are checked",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session with an unusual time zone to expose time-zone-dependent results. Failed tasks retry once."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.driver.memory", "4g")
        # Tests are too short to benefit from the optimising JIT compiler or to justify per-column call-site capture.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Let sessions and restarted streams share the codegen cache.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the test datasets."""
    if not (root_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(root_dir)


@pytest.fixture(scope="session")
def data_dir(
    request: pytest.FixtureRequest,
    data_root: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return a directory containing the selected dataset plus the edge-case rows."""
    source_dir = data_root / request.config.getoption("--data-set")
    tables = {
        name: [*read_input_records(source_dir, name), *EDGE_CASE_ROWS[name]]
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture(scope="module")
def query_runs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Yield a (session, result) future for each query tested by the module.

    Small queries spend most of their time waiting, so they run concurrently.
    """

    def run_query(name: str) -> tuple[SparkSession, pa.Table]:
        session = spark.newSession()
        return session, QUERIES[name](session, data_dir).toArrow()

    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)
