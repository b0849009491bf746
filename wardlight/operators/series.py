"""Skew-resistant ordered operations that never process a whole time series in one task.

One patient id can hold a third of all readings, so ``Window.partitionBy("patient_id")`` would not scale.
Each operation also partitions by time block, then handles block boundaries so that results stay exact.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    last,
    lit,
    max_by,
    row_number,
    sequence,
    unix_micros,
    when,
)

from wardlight.functions.times import DAY, period_number, shift_time
from wardlight.workspace import get_shuffle_partitions


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    block: timedelta,
    behind: timedelta = timedelta(0),
    ahead: timedelta = timedelta(0),
) -> DataFrame:
    """Add window function columns whose lookback and lookahead are bounded by ``behind`` and ``ahead``.

    Rows near a block boundary are replicated to the adjacent block. ``build_columns`` receives a window spec
    ordered by microseconds. The window may include rows outside the bounds, which the columns must ignore.
    """
    blocks = sequence(
        period_number(shift_time(time_col, -ahead), block),
        period_number(shift_time(time_col, behind), block),
    )
    window_spec = Window.partitionBy(*keys, "_block").orderBy("_micros")
    return (
        df.select(
            "*", unix_micros(time_col).alias("_micros"), explode(blocks).alias("_block")
        )
        .withColumns(build_columns(window_spec))
        .filter(col("_block") == period_number(time_col, block))
        .drop("_block", "_micros")
    )


def choose_block_duration(spark: SparkSession, overlap: timedelta) -> timedelta:
    """Choose the block for `with_bounded_window_columns` when a series may have any number of rows per minute.

    Longer blocks replicate fewer rows. Blocks shrink as the shuffle partition count grows, down to ``overlap``,
    so that a few days of one hot key are still spread across the whole cluster.
    """
    return max(overlap, min(12 * overlap, 5 * DAY / get_shuffle_partitions(spark)))


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step: timedelta,
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Find each key's maximal runs of rows exactly ``step`` apart; timestamps must be unique per key.

    Each run has its ``run_first`` and ``run_last`` time, its ``run_length`` and the maximum of every column
    in ``max_cols``. Runs are computed per day, and only those at a day boundary are merged across days.
    """
    max_aggregates = [F.max(name).alias(name) for name in max_cols]
    day = col("_day")
    # Gaps and islands: the step number minus the row number is constant within a run.
    daily_runs = (
        df.withColumn("_day", period_number(time_col, DAY))
        .withColumn(
            "_run",
            period_number(time_col, step)
            - row_number().over(Window.partitionBy(*keys, day).orderBy(time_col)),
        )
        .groupBy(*keys, day, "_run")
        .agg(
            F.min(time_col).alias("run_first"),
            F.max(time_col).alias("run_last"),
            count("*").alias("run_length"),
            *max_aggregates,
        )
    )
    is_inside_day = (period_number(shift_time("run_first", -step), DAY) == day) & (
        period_number(shift_time("run_last", step), DAY) == day
    )
    window_spec = Window.partitionBy(*keys, day).orderBy("run_first")
    return (
        daily_runs.withColumn("_day", when(is_inside_day, day))
        .withColumn(
            "_run",
            period_number("run_last", step) - F.sum("run_length").over(window_spec),
        )
        .groupBy(*keys, day, "_run")
        .agg(
            F.min("run_first").alias("run_first"),
            F.max("run_last").alias("run_last"),
            F.sum("run_length").alias("run_length"),
            *max_aggregates,
        )
        .drop("_day", "_run")
    )


def with_preceding_max(
    periods: DataFrame, time_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the maximum of ``value_col`` over all earlier rows, to a table with one row per period.

    Days are processed in parallel; only one row per day is sorted globally. ``periods`` is read twice.
    """

    def preceding_max(window_spec: WindowSpec) -> Column:
        return F.max(value_col).over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )

    periods_with_day = periods.withColumn("_day", period_number(time_col, DAY))
    daily_max = periods_with_day.groupBy("_day").agg(F.max(value_col).alias(value_col))
    day_start_values = daily_max.withColumn(
        value_col, preceding_max(Window.orderBy("_day"))
    )
    return (
        periods_with_day.unionByName(day_start_values, allowMissingColumns=True)
        .withColumn(
            output_col,
            preceding_max(
                Window.partitionBy("_day").orderBy(asc_nulls_first(time_col))
            ),
        )
        .filter(col(time_col).isNotNull())
        .drop("_day")
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` to each row of ``df`` from its key's latest version at or before ``time_col``, or null.

    ``versions`` must have one non-null value per key and timestamp. The inputs are unioned and forward-filled
    within each day, starting from the value carried over from earlier days, so no row ever matches more
    than one version. Both inputs are read twice.
    """
    timeline = (
        versions.select(*keys, time_col, value_col, lit(False).alias("_is_probe"))
        .unionByName(df.withColumn("_is_probe", lit(True)), allowMissingColumns=True)
        .withColumn("_day", period_number(time_col, DAY))
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_start_values = (
        timeline.groupBy(*keys, "_day")
        .agg(max_by(value_col, when(~col("_is_probe"), col(time_col))).alias(value_col))
        .withColumn(
            value_col, last(value_col, ignorenulls=True).over(prior_days_window)
        )
    )
    forward_fill_window = (
        Window.partitionBy(*keys, "_day")
        .orderBy(asc_nulls_first(time_col), "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(day_start_values, allowMissingColumns=True)
        .withColumn(
            value_col, last(value_col, ignorenulls=True).over(forward_fill_window)
        )
        .filter("_is_probe")
        .select(*df.columns, value_col)
    )
