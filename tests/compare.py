"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlight.plans import sql
from wardlight.sources.tables import SCHEMAS
from wardlight.workspace import get_checkpoint_dir


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as dictionaries, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields)).to_pylist()


def read_input_records(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read an input table without Spark and convert it with `records`."""
    return records(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def get_latest_output_dir(spark: SparkSession, prefix: str) -> str:
    """Return the most recently modified query output directory with the given ``prefix``."""
    return str(
        max(
            Path(get_checkpoint_dir(spark)).glob(f"{prefix}-*"),
            key=lambda path: path.stat().st_mtime_ns,
        )
    )


def rows(result: DataFrame | pa.Table | Iterable[dict], *columns: str) -> list[tuple]:
    """Return a result as sorted tuples, optionally selecting only ``columns``."""
    result_records = (
        records(result) if isinstance(result, DataFrame | pa.Table) else result
    )
    return _sort_rows(
        tuple(record[name] for name in columns or record) for record in result_records
    )


def group_records(
    input_records: Iterable[dict], *columns: str
) -> dict[object, list[dict]]:
    """Group records by ``columns``. Keys are single values for one column and tuples for several."""
    groups = defaultdict(list)
    for record in input_records:
        groups[itemgetter(*columns)(record)].append(record)
    return dict(groups)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str | Path, name: str, **overrides: pa.Table) -> pa.Table:
    """Run the SQL statement ``name`` on ``data_dir`` in DuckDB. ``overrides`` replace input or intermediate tables."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS.keys() - overrides.keys():
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        for table_name, table in overrides.items():
            conn.register(table_name, table)
        return conn.sql(sql.build_statement(name, given=overrides)).to_arrow_table()


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            _value_sort_key(value) for value in row if not isinstance(value, float)
        ]
        return (
            exact_keys,
            [
                math.inf if math.isnan(value) else value
                for value in row
                if isinstance(value, float)
            ],
            repr(row),
        )

    return sorted(unsorted_rows, key=sort_key)


def _value_sort_key(value: object) -> tuple:
    return (
        type(value).__name__,
        value if isinstance(value, int | str | datetime) else str(value),
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
