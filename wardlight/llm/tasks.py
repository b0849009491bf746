"""Helpers for running NumPy kernels in Spark tasks, with size-bounded slices and models cached per worker."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from wardlight.llm.arrays import bounded_slices, run_offsets

Model = TypeVar("Model")

# Kernels allocate arrays many times larger than their input. At this size, those arrays still fit in the CPU cache.
SLICE_BYTES = 2**18

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1_900_000


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about 2 MB, unless the session already configures a limit.

    Batches are allocated off-heap, where the default size adds hundreds of megabytes to each executor's footprint.
    The setting is not restored because results are evaluated lazily, after the operator has returned.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of about ``slice_bytes``, without splitting values."""

    def apply(column: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                kernel(column[row_slice])
                for row_slice in bounded_slices(column, slice_bytes)
            ]
        )
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(apply, return_type)


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in slices containing about ``slice_bytes`` of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in bounded_slices(batch["text"], slice_bytes)
        )
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def broadcast_model(
    spark: SparkSession, factory: Callable[..., Model], *factory_args: object
) -> Callable[[], Model]:
    """Broadcast ``factory_args`` and return a getter that builds the model once per worker and caches it."""
    broadcast = spark.sparkContext.broadcast({"data": factory_args})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = factory(*cache["data"])
        return cache["model"]

    return get_model


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    output_schema: StructType | str,
) -> DataFrame:
    """Group by the integer ``key_columns`` and apply ``kernel`` to each group. The caller must bound group sizes.

    Unlike ``applyInArrow``, this sends many small groups to Python in a single batch.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = []
        for batch in batches:
            batch = pa.concat_batches([*pending_group, batch])
            offsets = np.unique(
                np.concatenate(
                    [run_offsets(batch[name].to_numpy()) for name in key_columns]
                )
            ).tolist()
            if results := [
                kernel(batch[start:stop]) for start, stop in pairwise(offsets[:-1])
            ]:
                yield pa.concat_batches(results)
            pending_group = [batch[offsets[-2] :]]
        yield from map(kernel, pending_group)

    return (
        df.repartition(*key_columns)
        .sortWithinPartitions(*key_columns)
        .mapInArrow(process_partition, output_schema)
    )
