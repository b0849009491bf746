"""Compute global row indices and running totals without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from wardlight.workspace import Materializer

# monotonically_increasing_id stores the per-partition row number in the lower 33 bits and the partition ID above them.
_PARTITION_ID_SHIFT = 33


def with_increasing_id(
    df: DataFrame,
    id_col: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an ID ordered by the unique key ``partition_cols + sort_cols``, consecutive within each partition key."""
    sorted_df = df.repartitionByRange(*partition_cols).sortWithinPartitions(
        *partition_cols, *sort_cols
    )
    return sorted_df.withColumn(id_col, monotonically_increasing_id())


def with_row_index(
    df: DataFrame, order_by: Sequence[str], materializer: Materializer
) -> DataFrame:
    """Add ``place``, the zero-based row index by the unique key ``order_by``, and ``block``, its range partition ID."""
    sorted_df = materializer(with_increasing_id(df, "place", order_by)).withColumn(
        "block", shiftright("place", _PARTITION_ID_SHIFT)
    )
    block_offsets = materializer(_compute_block_offsets(sorted_df, {"rows": lit(1)}))
    row_index = col("rows_in_earlier_blocks") + col("place") % 2**_PARTITION_ID_SHIFT
    return (
        sorted_df.join(broadcast(block_offsets), "block")
        .withColumn("place", row_index)
        .drop("rows_in_earlier_blocks")
    )


def with_running_totals(
    df: DataFrame, order_by: Column | str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add inclusive running totals of ``amounts``, ordered by ``block`` and then ``order_by``.

    ``df`` is scanned twice. One row per block is shuffled to a single task and broadcast, so the number of blocks
    must be bounded, for example by the shuffle partition count.
    """
    cumulative_window = (
        Window.partitionBy("block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: col(f"{name}_in_earlier_blocks") + F.sum(amount).over(cumulative_window)
        for name, amount in amounts.items()
    }
    block_offsets = broadcast(_compute_block_offsets(df, amounts))
    return (
        df.join(block_offsets, "block")
        .withColumns(totals)
        .select(*df.columns, *amounts)
    )


def _compute_block_offsets(df: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    block_totals = df.groupBy("block").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    cumulative_window = Window.orderBy("block")
    return block_totals.select(
        "block",
        *(
            (F.sum(name).over(cumulative_window) - col(name)).alias(
                f"{name}_in_earlier_blocks"
            )
            for name in amounts
        ),
    )
