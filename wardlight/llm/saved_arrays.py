"""Save and load a fitted model's arrays as a small Parquet table, on any storage that Spark supports."""

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write a new table with each array's ``name`` and its ``content`` in NumPy's ``.npy`` format."""
    table = pa.table(
        {"name": list(arrays), "content": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by `save_arrays`. Pickle is disabled, so loading cannot execute code."""
    rows = spark.read.parquet(path).collect()
    return {
        row.name: np.load(io.BytesIO(row.content), allow_pickle=False) for row in rows
    }


def _serialize_array(values: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values, allow_pickle=False)
    return buffer.getvalue()
