"""Fixtures for the corpus operators."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from wardlight.workspace import session_settings


@pytest.fixture(scope="session")
def corpus_dir(request: pytest.FixtureRequest, data_root: Path) -> str:
    return str(data_root / request.config.getoption("--data-set"))


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables by disabling partition coalescing and auto-broadcast joins and shrinking Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield
