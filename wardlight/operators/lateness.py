"""Simulate streaming watermark behaviour in batch, from the history of landed readings.

Readings are assigned to micro-batches by ``landed_at``. A batch's watermark is the maximum event time of all
earlier batches minus the delay, and a reading is dropped from windows that end at or before it. Since the
watermark is a running maximum over batches, years of triggers need only a few aggregations rather than a replay.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    timestamp_micros,
    when,
)

from wardlight.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    micros,
    period_number,
    shift_time,
)
from wardlight.functions.values import weighted_count_if
from wardlight.operators.keyed import null_safe_join, with_join_hint
from wardlight.operators.readings import valid_readings, with_event_time
from wardlight.operators.rules import (
    RULES,
    Rule,
    breaches_any_rule,
    first_breach_outcome,
)
from wardlight.operators.series import with_preceding_max
from wardlight.operators.windows import (
    window_bounds,
    first_window_index,
    assign_windows,
    last_window_index,
    measure_columns,
    merge_partial_aggregates,
    summarize_windows,
    totals,
)
from wardlight.schema import SERIES_KEY, VITALS, WINDOW_KEY
from wardlight.settings import SLIDING, TRIGGER_INTERVAL, Windowing
from wardlight.workspace import materialize, spread

CANDIDATE_WATERMARK_DELAYS = tuple(
    minutes * MINUTE for minutes in (0, 1, 2, 5, 10, 20, 30, 60, 240)
)

# Number of consecutive windows of a series processed by the same task.
_WINDOWS_PER_BLOCK = 64


def build_window_versions(
    readings: DataFrame, windowing: Windowing = SLIDING, watermark: Column | None = None
) -> DataFrame:
    """Build the window change log from valid readings that have a ``batch_start``.

    Returns one cumulative summary per window for each batch that added a reading to it. Readings are shuffled
    once, by block of windows. Within a block, readings with the same batch and windows are pre-aggregated,
    and the partial aggregates are exploded to each overlapping window.
    """
    return _build_versions_by_block(readings, windowing, watermark).drop("block")


def _build_versions_by_block(
    readings: DataFrame, windowing: Windowing, watermark: Column | None
) -> DataFrame:
    """Like `build_window_versions`, but keep ``block`` so grouping by window and block needs no extra shuffle."""
    first_index = first_window_index("event_time", windowing)
    if watermark is not None:
        first_index = greatest(first_index, first_window_index(watermark, windowing))
    block_size = _WINDOWS_PER_BLOCK
    partial_aggregates = (
        readings.withColumns(
            {"first": first_index, "last": last_window_index("event_time", windowing)}
        )
        .filter("first <= last")
        .select(*SERIES_KEY, *VITALS, "first", "last", "batch_start")
        .selectExpr(
            "*",
            f"explode(sequence(floor(first / {block_size}), floor(last / {block_size}))) AS block",
        )
        .transform(spread, *SERIES_KEY, "block")
        .groupBy(*SERIES_KEY, "block", "first", "last", "batch_start")
        .agg(*totals())
        .selectExpr(
            "*",
            f"explode(sequence(greatest(first, block * {block_size}), least(last, (block + 1) * {block_size} - 1))) AS number",
        )
    )
    batch_window = Window.partitionBy("number", "block", *SERIES_KEY).orderBy(
        "batch_start"
    )
    cumulative_window = batch_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_last_in_batch = (
        ~lead("batch_start").over(batch_window).eqNullSafe(col("batch_start"))
    )
    window_start = timestamp_micros(col("number") * micros(windowing.slide))
    version_key = (*SERIES_KEY, "block", "number", "batch_start")
    return (
        partial_aggregates.select(
            *version_key,
            *merge_partial_aggregates(cumulative_window),
            is_last_in_batch.alias("ends_batch"),
        )
        .filter("ends_batch")
        .select(
            *SERIES_KEY,
            *window_bounds(window_start, windowing),
            *measure_columns(),
            "batch_start",
            "block",
        )
    )


class LandingHistory:
    """Simulate a stream over all landed rows, valid or not, with one micro-batch per ``batch_length``.

    A single pass counts each batch's arrivals by the windows they belong to. That table grows with the length
    of the history but not with the number of patients, and determines all watermarks and late-data drops.
    """

    def __init__(
        self,
        landed: DataFrame,
        batch_length: timedelta = TRIGGER_INTERVAL,
        windowing: Windowing = SLIDING,
    ) -> None:
        self.batch_length = batch_length
        self.windowing = windowing
        self._landed = landed.withColumn(
            "batch_start", floor_time("landed_at", batch_length)
        )
        arrival_counts = materialize(
            with_event_time(self._landed)
            .withColumn(
                "event_time", when(col("patient_id").isNotNull(), col("event_time"))
            )
            .groupBy(
                "batch_start",
                first_window_index("event_time", windowing),
                last_window_index("event_time", windowing),
            )
            .agg(count("*").alias("count"), F.max("event_time").alias("event_time"))
            .select("batch_start", "event_time", "count")
        )
        batches = arrival_counts.groupBy("batch_start").agg(
            F.max("event_time").alias("newest")
        )
        event_time_progress = with_join_hint(
            materialize(
                with_preceding_max(
                    batches, "batch_start", "newest", "newest_before"
                ).drop("newest")
            )
        )
        self._arrivals = arrival_counts.join(event_time_progress, "batch_start")
        self._readings = valid_readings(self._landed).join(
            event_time_progress, "batch_start"
        )
        self._watermark = shift_time("newest_before", -windowing.watermark_delay)

    def change_log(self) -> DataFrame:
        """Return every window version the stream would emit, with its ``batch_start``."""
        return build_window_versions(self._readings, self.windowing, self._watermark)

    def final_windows(self) -> DataFrame:
        """Return the latest version of each window in the change log."""
        return (
            assign_windows(self._readings, self.windowing)
            .filter(self._watermark.isNull() | (col("window_end") > self._watermark))
            .groupBy(*WINDOW_KEY)
            .agg(*totals())
            .select(
                *SERIES_KEY,
                *window_bounds(col("window_start"), self.windowing),
                *measure_columns(),
            )
        )

    def repaired_windows(self) -> DataFrame:
        """Recompute the windows that had late readings dropped by the watermark, using all their readings.

        Only the hours around a patient's late readings are re-aggregated.
        """
        late_readings = self._readings.filter(
            count_expired_windows(self._watermark, self.windowing) > 0
        )
        affected_windows = materialize(
            assign_windows(late_readings, self.windowing)
            .filter(col("window_end") <= self._watermark)
            .select(*WINDOW_KEY, "window_end")
            .distinct()
        )
        hours = sequence(
            period_number("window_start", HOUR), period_number("window_end", HOUR)
        )
        affected_hours = affected_windows.select(
            "patient_id", explode(hours).alias("hour")
        ).distinct()
        candidate_readings = (
            valid_readings(self._landed)
            .withColumn("hour", period_number("event_time", HOUR))
            .join(affected_hours, ["patient_id", "hour"], "left_semi")
        )
        return null_safe_join(
            summarize_windows(candidate_readings, self.windowing),
            affected_windows,
            WINDOW_KEY,
            "left_semi",
        )

    def trigger_report(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Count rows, valid readings, late readings, updated windows and rule alerts per batch."""
        is_late = count_expired_windows(self._watermark, self.windowing) > 0
        input_counts = self._arrivals.groupBy("batch_start").agg(
            F.sum("count").alias("row_count"),
            weighted_count_if(col("event_time").isNotNull()).alias("valid_count"),
            weighted_count_if(is_late).alias("late_count"),
        )
        update_counts = (
            self.change_log()
            .groupBy("batch_start")
            .agg(
                count("*").alias("updated_windows"),
                count_if(breaches_any_rule(rules)).alias("rule_alerts"),
            )
        )
        return input_counts.join(update_counts, "batch_start", "left").fillna(0)

    def alert_history(self, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Return the first alert time, alert count and final alert status of each window that ever alerted."""
        rule_names = lit([rule.name for rule in rules])
        alerted_at = when(col("place").isNotNull(), col("batch_start"))
        return (
            _build_versions_by_block(self._readings, self.windowing, self._watermark)
            .withColumn("place", first_breach_outcome(rules.index, rules))
            .groupBy(*WINDOW_KEY, "block")
            .agg(
                count("*").alias("version_count"),
                count("place").alias("alert_count"),
                shift_time(F.min(alerted_at), self.batch_length).alias(
                    "first_alert_at"
                ),
                get(rule_names, min_by("place", alerted_at)).alias("first_rule"),
                get(rule_names, max_by("place", "batch_start")).alias("final_rule"),
            )
            .filter("alert_count > 0")
            .drop("block")
            .withColumn("is_withdrawn", col("final_rule").isNull())
        )

    def delay_sweep(
        self, delays: Sequence[timedelta] = CANDIDATE_WATERMARK_DELAYS
    ) -> DataFrame:
        """For each candidate watermark delay, count the readings included in all, some or none of their windows."""
        expired_counts = [
            count_expired_windows(shift_time("newest_before", -delay), self.windowing)
            for delay in delays
        ]
        window_counts = self._arrivals.filter(col("event_time").isNotNull()).select(
            "count",
            count_containing_windows(self.windowing).alias("held"),
            *(
                expired_count.alias(f"lost_{i}")
                for i, expired_count in enumerate(expired_counts)
            ),
        )
        summary_sql = ", ".join(
            f"""struct({delay // MINUTE} AS delay_minutes,
                coalesce(sum(count) FILTER (WHERE lost_{i} = 0), 0) AS kept_count,
                coalesce(sum(count) FILTER (WHERE lost_{i} > 0 AND lost_{i} < held), 0) AS partly_lost_count,
                coalesce(sum(count) FILTER (WHERE lost_{i} = held), 0) AS lost_count,
                coalesce(sum(count * lost_{i}), 0) AS windows_lost)"""
            for i, delay in enumerate(delays)
        )
        return window_counts.selectExpr(f"inline(array({summary_sql}))")


def count_containing_windows(windowing: Windowing = SLIDING) -> Column:
    """Count the windows that contain a reading's ``event_time``."""
    return (
        last_window_index("event_time", windowing)
        - first_window_index("event_time", windowing)
        + 1
    )


def count_expired_windows(watermark: Column, windowing: Windowing = SLIDING) -> Column:
    """Count a reading's windows that end at or before ``watermark``; 0 if the watermark is null."""
    unclamped_count = first_window_index(watermark, windowing) - first_window_index(
        "event_time", windowing
    )
    return least(greatest(unclamped_count, lit(0)), count_containing_windows(windowing))
