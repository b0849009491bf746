"""Per-patient summaries over event-time windows, for both batch and streaming DataFrames.

Summaries are built from partial aggregates (sums, counts and maxima), which can be merged across tasks before the
shuffle, across micro-batches in the state store, and across age groups or arrival batches afterwards.
Every grouping key includes the window, which limits skew by distributing a high-volume patient id over time.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, timestamp_micros

from wardlight.functions.times import DAY, interval, micros, period_number, shift_time
from wardlight.schema import MEAN_COLUMNS, PEAK_COLUMNS, SERIES_KEY, VITALS
from wardlight.settings import SLIDING, Windowing

# Spark's watermark starts in 1970, so even the first batch would drop readings from a clock reset to an earlier
# date. Event times in stateful operators, and their progress reports, are therefore shifted exactly 2,000 years ahead.
STATE_TIME_OFFSET = 730_485 * DAY

# Time bucket size for `repartition_by_series_and_time`. About one in this many windows crosses into the next bucket.
_WINDOW_LENGTHS_PER_BUCKET = 24

_PARTIAL_AGGREGATES = {
    **{f"sum_{vital}": f"sum({vital})" for vital in VITALS},
    **{f"count_{vital}": f"count({vital})" for vital in VITALS},
    "reading_count": "count(*)",
    **{peak: f"max({vital})" for vital, peak in PEAK_COLUMNS.items()},
}

_MEAN_EXPRS = tuple(
    f"nanvl(try_divide(sum_{vital}, count_{vital}), NULL) AS {mean_column}"
    for vital, mean_column in MEAN_COLUMNS.items()
)
_MEASURE_EXPRS = (
    *_MEAN_EXPRS,
    "reading_count",
    *(f"nanvl({peak}, NULL) AS {peak}" for peak in PEAK_COLUMNS.values()),
)


def assign_windows(readings: DataFrame, windowing: Windowing = SLIDING) -> DataFrame:
    """Explode each valid reading into one row per window that contains it, with ``window_start`` and ``window_end``.

    The windows match those of Spark's ``window``, but the timestamp is aligned once rather than once per window.
    """
    slide = windowing.slide
    slide_offsets = lit(list(range(math.ceil(windowing.length / slide))))
    start = timestamp_micros((col("_last") - col("_back")) * micros(slide))
    windowed = (
        readings.withColumn("_last", last_window_index("event_time", windowing))
        .withColumn("_back", explode(slide_offsets))
        .select(*readings.columns, *window_bounds(start, windowing))
    )
    return (
        windowed.filter("event_time < window_end")
        if windowing.length % slide
        else windowed
    )


def window_bounds(start: Column, windowing: Windowing = SLIDING) -> list[Column]:
    """Return the ``window_start`` and ``window_end`` columns for the window that begins at ``start``."""
    return [
        start.alias("window_start"),
        shift_time(start, windowing.length).alias("window_end"),
    ]


def first_window_index(time: Column | str, windowing: Windowing = SLIDING) -> Column:
    """Return the index, in slides since the epoch, of the first window that ends after ``time``."""
    return period_number(shift_time(time, -windowing.length), windowing.slide) + 1


def last_window_index(time: Column | str, windowing: Windowing = SLIDING) -> Column:
    """Return the index of the last window that starts at or before ``time``."""
    return period_number(time, windowing.slide)


def totals() -> list[Column]:
    """Return expressions that compute partial aggregates from readings."""
    return [
        expr(f"{aggregate} AS {name}")
        for name, aggregate in _PARTIAL_AGGREGATES.items()
    ]


def merge_partial_aggregates(window_spec: WindowSpec | None = None) -> list[Column]:
    """Return expressions that merge partial aggregates within a group, or over ``window_spec`` if given."""
    merged = {
        name: F.max(name) if name in PEAK_COLUMNS.values() else F.sum(name)
        for name in _PARTIAL_AGGREGATES
    }
    return [
        (aggregate if window_spec is None else aggregate.over(window_spec)).alias(name)
        for name, aggregate in merged.items()
    ]


def measure_columns() -> list[Column]:
    """Return the mean, reading count and peak columns derived from partial aggregates.

    A mean or peak is null if the vital has no values or any of them is NaN.
    """
    return [expr(measure) for measure in _MEASURE_EXPRS]


def with_means(window_totals: DataFrame) -> DataFrame:
    """Add mean columns, keeping the partial aggregates so that they can be merged later."""
    return window_totals.selectExpr("*", *_MEAN_EXPRS)


def repartition_by_series_and_time(
    readings: DataFrame, windowing: Windowing = SLIDING
) -> DataFrame:
    """Repartition valid readings by series and time bucket to co-locate readings that are close in time.

    This lets `summarize_windows` aggregate map-side. A reading isolated in its partition cannot be combined with
    others, and is shuffled as one row of partial aggregates per window.
    """
    return readings.repartition(
        *SERIES_KEY,
        period_number("event_time", windowing.length * _WINDOW_LENGTHS_PER_BUCKET),
    )


def summarize_windows(
    readings: DataFrame,
    windowing: Windowing = SLIDING,
    key: Sequence[str] = SERIES_KEY,
    **extra: Column,
) -> DataFrame:
    """Aggregate valid readings into one row per key and non-empty window, including any ``extra`` aggregates.

    For streaming input, the watermark bounds the state: late readings are dropped from windows it has closed.
    """
    if readings.isStreaming:
        window_intervals = (
            windowing.length,
            windowing.slide,
            STATE_TIME_OFFSET % windowing.slide,
        )
        window = F.window("event_time", *map(interval, window_intervals))
        groups = with_shifted_watermark(readings, windowing.watermark_delay).groupBy(
            *key, window
        )
        start = shift_time("window.start", -STATE_TIME_OFFSET)
    else:
        # Grouping by the plain window_start column lets downstream steps on the same key reuse this shuffle.
        groups = assign_windows(readings, windowing).groupBy(*key, "window_start")
        start = col("window_start")
    aggregated = groups.agg(
        *totals(), *(aggregate.alias(name) for name, aggregate in extra.items())
    )
    return aggregated.select(
        *key, *window_bounds(start, windowing), *measure_columns(), *extra
    )


def with_shifted_watermark(readings: DataFrame, delay: timedelta) -> DataFrame:
    """Shift ``event_time`` forward by `STATE_TIME_OFFSET` and add a watermark, for use by a stateful operator."""
    shifted = readings.withColumn(
        "event_time", shift_time("event_time", STATE_TIME_OFFSET)
    )
    return shifted.withWatermark("event_time", interval(delay))
