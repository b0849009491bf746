"""Every query must handle empty input, since a new installation has no data yet."""

import pytest

from tests.build import write_tables
from wardlight.plans.catalog import QUERIES

# Parameter sweeps return a row for every candidate, even when its counts are zero.
EMPTY_INPUT_ROW_COUNTS = {"rule_limit_sweep": 126, "watermark_delay_sweep": 9}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables_and_leaves_session_unchanged(
    spark, query_runs, name
):
    session, result = query_runs[name].result()

    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert session.conf.getAll == spark.newSession().conf.getAll
    assert not session.streams.active
