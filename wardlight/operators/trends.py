"""Trends in each patient's vitals over time. All operators take the output of `get_usable_readings`."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardlight.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    micros,
    micros_between,
    period_number,
    utc_date,
)
from wardlight.operators.readings import unpivot_vitals
from wardlight.operators.series import (
    choose_block_duration,
    with_bounded_window_columns,
)
from wardlight.schema import MEAN_COLUMNS, VITALS
from wardlight.settings import DEFAULT_LIMITS, SLOT_DURATION, Limits
from wardlight.workspace import spread


def compute_slot_means(
    readings: DataFrame, vitals: Sequence[str] = VITALS
) -> DataFrame:
    """Compute the mean of each vital per patient and five-minute slot, across devices and age groups."""
    slots = readings.groupBy(
        "patient_id", floor_time("event_time", SLOT_DURATION).alias("slot_start")
    )
    return slots.agg(*(avg(vital).alias(vital) for vital in vitals))


def find_abrupt_glucose_changes(
    readings: DataFrame, threshold: float = 30
) -> DataFrame:
    """Return slots whose mean glucose differs from the immediately preceding slot by more than ``threshold``."""

    def build_lag_columns(window_spec: WindowSpec) -> dict[str, Column]:
        is_adjacent = micros_between(
            lag("slot_start").over(window_spec), "slot_start"
        ) == micros(SLOT_DURATION)
        return {
            "previous_glucose": when(is_adjacent, lag("avg_glucose").over(window_spec))
        }

    slots = compute_slot_means(readings.filter(col("glucose").isNotNull()), ["glucose"])
    slots = slots.withColumnRenamed("glucose", "avg_glucose")
    return (
        with_bounded_window_columns(
            slots,
            ["patient_id"],
            "slot_start",
            build_lag_columns,
            block=DAY,
            behind=SLOT_DURATION,
        )
        .withColumn("glucose_change", col("avg_glucose") - col("previous_glucose"))
        .filter(F.abs("glucose_change") > threshold)
        .withColumn(
            "direction", when(col("glucose_change") > 0, "rise").otherwise("fall")
        )
    )


def compute_heart_rate_irregularity(
    readings: DataFrame,
    max_gap: timedelta = 90 * SECOND,
    jump_threshold: float = 15,
    min_pairs: int = 4,
) -> DataFrame:
    """Summarize heart rate changes between consecutive event times at most ``max_gap`` apart, per device and slot."""

    def build_delta_columns(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "gap": micros_between(lag("event_time").over(window_spec), "event_time"),
            "change": col("heart_rate") - lag("heart_rate").over(window_spec),
        }

    key = ["patient_id", "device_id"]
    timestamp_means = (
        readings.filter(col("heart_rate").isNotNull())
        .groupBy(*key, "event_time")
        .agg(avg("heart_rate").alias("heart_rate"))
    )
    change = col("change")
    block_duration = choose_block_duration(readings.sparkSession, max_gap)
    return (
        with_bounded_window_columns(
            timestamp_means,
            key,
            "event_time",
            build_delta_columns,
            block=block_duration,
            behind=max_gap,
        )
        .filter(col("gap") <= micros(max_gap))
        .groupBy(*key, floor_time("event_time", SLOT_DURATION).alias("slot_start"))
        .agg(
            count("*").alias("pair_count"),
            sqrt(avg(change * change)).alias("rms_change"),
            count_if(F.abs(change) > jump_threshold).alias("jump_count"),
        )
        .filter(col("pair_count") >= min_pairs)
        .withColumn("is_irregular", col("jump_count") * 2 > col("pair_count"))
    )


def compute_trailing_means(
    readings: DataFrame, lookback: timedelta = SLOT_DURATION
) -> DataFrame:
    """Compute each patient's rolling means over the ``lookback`` interval ending at each event time.

    Spark re-aggregates a sliding frame for every row, which is quadratic for a high-volume patient id. Instead,
    time is split into blocks of length ``lookback``, so each frame is a prefix of the current block plus a suffix
    of the previous one, and both are running sums. Nothing is subtracted, so an extreme value cannot affect
    the result after it leaves the frame.
    """
    sum_columns = [
        f"{agg_name}_{vital}" for vital in VITALS for agg_name in ("sum", "count")
    ] + ["reading_count"]
    # Consecutive blocks share a partition, so most rows are copied to the next block (is_lent) only after the shuffle.
    blocks_per_bucket = (
        choose_block_duration(readings.sparkSession, lookback) // lookback
    )
    block_index = period_number("event_time", lookback)
    bucket_indices = sequence(
        floor(block_index / blocks_per_bucket),
        floor((block_index + 1) / blocks_per_bucket),
    )
    replicated = (
        readings.select(
            "patient_id",
            "event_time",
            *VITALS,
            explode(bucket_indices).alias("stretch"),
        )
        .transform(spread, "patient_id", "stretch")
        .groupBy("patient_id", "stretch", "event_time")
        .agg(
            *(
                expr(f"{agg_name}({vital}) AS {agg_name}_{vital}")
                for vital in VITALS
                for agg_name in ("sum", "count")
            ),
            count("*").alias("reading_count"),
        )
        .withColumn("home", block_index)
        .selectExpr("*", "stack(2, home, false, home + 1, true) AS (block, is_lent)")
        .filter(f"floor(block / {blocks_per_bucket}) = stretch")
        # A copied row sorts just before an original row with the same offset, making the frame's start exclusive.
        .selectExpr(
            "*",
            f"2 * pmod(unix_micros(event_time), {micros(lookback)}) - int(is_lent) AS place",
        )
    )
    frame_template = "PARTITION BY block, stretch, patient_id ORDER BY place {} ROWS UNBOUNDED PRECEDING"
    prefix_frame = frame_template.format("ASC")
    suffix_frame = frame_template.format("DESC")
    rolling_totals = replicated.selectExpr(
        "patient_id",
        "event_time",
        "is_lent",
        *(
            f"coalesce(sum(if(is_lent, NULL, {column})) OVER ({prefix_frame}), 0)"
            f" + coalesce(sum(if(is_lent, {column}, NULL)) OVER ({suffix_frame}), 0) AS {column}"
            for column in sum_columns
        ),
    )
    return rolling_totals.filter("NOT is_lent").selectExpr(
        "patient_id",
        "event_time",
        "reading_count",
        *(
            f"try_divide(sum_{vital}, count_{vital}) AS {mean_column}"
            for vital, mean_column in MEAN_COLUMNS.items()
        ),
    )


def compute_time_in_range(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    fill_limit: timedelta = SLOT_DURATION,
) -> DataFrame:
    """Compute the seconds per patient and day that heart rate and glucose were below, within and above their limits.

    Each value is forward-filled until the vital's next value, for at most ``fill_limit``. Its whole duration
    is attributed to the day on which it starts.
    """
    ranges = {
        "heart_rate": (limits.heart_rate_min, limits.heart_rate_max),
        "glucose": (limits.glucose_min, limits.glucose_max),
    }

    def build_duration_columns(window_spec: WindowSpec) -> dict[str, Column]:
        next_time_template = "lead(if({0} IS NULL, NULL, event_time)) IGNORE NULLS"
        micros_to_next = {
            vital: micros_between(
                "event_time", expr(next_time_template.format(vital)).over(window_spec)
            )
            for vital in ranges
        }
        return {
            f"held_{vital}": least(micros_to_next[vital], lit(micros(fill_limit)))
            for vital in ranges
        }

    def aggregate_durations(vital: str, low: float, high: float) -> Column:
        value = col(vital)
        below, within, above = (
            F.sum(when(condition, col(f"held_{vital}")).otherwise(0))
            for condition in (value < low, value.between(low, high), value > high)
        )
        return struct(
            lit(vital).alias("vital"),
            (below / micros(SECOND)).alias("seconds_below"),
            (within / micros(SECOND)).alias("seconds_within"),
            (above / micros(SECOND)).alias("seconds_above"),
            try_divide(within, below + within + above).alias("share_within"),
        )

    timestamp_means = readings.groupBy("patient_id", "event_time").agg(
        *(avg(vital).alias(vital) for vital in ranges)
    )
    block_duration = choose_block_duration(readings.sparkSession, fill_limit)
    return (
        with_bounded_window_columns(
            timestamp_means,
            ["patient_id"],
            "event_time",
            build_duration_columns,
            block=block_duration,
            ahead=fill_limit,
        )
        .groupBy("patient_id", utc_date("event_time").alias("event_date"))
        .agg(
            array(
                *(
                    aggregate_durations(vital, *bounds)
                    for vital, bounds in ranges.items()
                )
            ).alias("per_vital")
        )
        .select("patient_id", "event_date", inline("per_vital"))
        .filter(col("share_within").isNotNull())
    )


def find_baseline_outliers(
    readings: DataFrame,
    vitals: Sequence[str] = ("heart_rate", "bp_systolic", "glucose"),
    lookback: timedelta = 48 * HOUR,
    min_slots: int = 6,
    threshold: float = 3,
) -> DataFrame:
    """Return slot means more than ``threshold`` standard deviations from the patient's rolling baseline.

    The baseline covers the slots in the preceding ``lookback``. Its standard deviation is floored at 1, so small
    changes from a very stable baseline are not flagged. As in `compute_trailing_means`, it combines a prefix of the
    current time block with a suffix of the previous one. Both use running moments, so the cost per slot does not
    depend on the baseline size.
    """
    replicated = (
        unpivot_vitals(
            compute_slot_means(readings, vitals), ["patient_id", "slot_start"], vitals
        )
        .withColumn("home", period_number("slot_start", lookback))
        .selectExpr("*", "stack(2, home, false, home + 1, true) AS (block, is_lent)")
        # A copied slot sorts just after an original slot with the same offset, making the baseline's start inclusive.
        .selectExpr(
            "*",
            f"2 * pmod(unix_micros(slot_start), {micros(lookback)}) + int(is_lent) AS place",
        )
    )
    frame_template = "PARTITION BY block, patient_id, vital ORDER BY place {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    segments = {
        "head": ("NOT is_lent", frame_template.format("ASC")),
        "tail": ("is_lent", frame_template.format("DESC")),
    }
    moments = replicated.selectExpr(
        "*",
        *(
            f"coalesce({agg_name}(if({condition}, value, NULL)) OVER ({frame}), 0) AS {segment}_{agg_name}"
            for segment, (condition, frame) in segments.items()
            for agg_name in ("count", "avg", "var_pop")
        ),
    )
    z_score = (col("value") - col("baseline_mean")) / greatest(
        sqrt("variance"), lit(1.0)
    )
    return (
        moments.filter("NOT is_lent")
        .selectExpr(
            "*",
            "head_count + tail_count AS baseline_slots",
            "try_divide(head_count, baseline_slots) AS head",
            "1 - head AS tail",
            "head * head_avg + tail * tail_avg AS baseline_mean",
            "head * head_var_pop + tail * tail_var_pop + head * tail * pow(head_avg - tail_avg, 2) AS variance",
        )
        .filter((col("baseline_slots") >= min_slots) & (F.abs(z_score) > threshold))
        .select(
            "patient_id",
            "vital",
            "slot_start",
            col("value").alias("slot_mean"),
            "baseline_slots",
            "baseline_mean",
            z_score.alias("z_score"),
        )
    )
