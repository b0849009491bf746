"""Data quality checks for devices and feeds, and reconciliation against the patient roster."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from wardlight.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    micros,
    micros_between,
    parse_timestamp,
    seconds_between,
    shift_time,
    utc_date,
)
from wardlight.functions.values import any_of, weighted_count_if, nan_to_null
from wardlight.operators.keyed import exact_quantile, with_join_hint
from wardlight.operators.readings import (
    PLAUSIBLE_RANGES,
    get_latest_landing_time,
    valid_readings,
)
from wardlight.operators.rules import RULES, Rule, breaches_any_rule, rule_name
from wardlight.operators.series import as_of_join, find_consecutive_runs
from wardlight.operators.windows import (
    assign_windows,
    merge_partial_aggregates,
    totals,
    with_means,
)
from wardlight.schema import (
    MEAN_COLUMNS,
    READING_SCHEMA,
    SERIES_KEY,
    VITALS,
    WINDOW_KEY,
)
from wardlight.settings import SLIDING, SLOT_DURATION, Windowing
from wardlight.workspace import materialize


def landing_delay() -> Column:
    """Return the seconds from a valid reading's event time to its landing; negative if the device clock is ahead."""
    return seconds_between("event_time", "landed_at")


def build_quality_report(raw_readings: DataFrame) -> DataFrame:
    """Count invalid, incomplete, implausible and duplicate rows by landing date and device."""
    is_incomplete = any_of(nan_to_null(vital).isNull() for vital in VITALS)
    is_implausible = any_of(
        ~nan_to_null(vital).between(*bounds)
        for vital, bounds in PLAUSIBLE_RANGES.items()
    )
    return (
        raw_readings.groupBy(
            utc_date("landed_at").alias("landed_date"), *READING_SCHEMA.names
        )
        .count()
        .groupBy("landed_date", "device_id")
        .agg(
            F.sum("count").alias("row_count"),
            weighted_count_if(col("patient_id").isNull()).alias("no_patient_count"),
            weighted_count_if(parse_timestamp(col("timestamp")).isNull()).alias(
                "bad_time_count"
            ),
            weighted_count_if(is_incomplete).alias("missing_vital_count"),
            weighted_count_if(is_implausible).alias("implausible_count"),
            F.sum(col("count") - 1).alias("repeat_count"),
        )
    )


def compute_clock_skew(
    readings: DataFrame,
    windowing: Windowing = SLIDING,
    reset_threshold: timedelta = 30 * DAY,
) -> DataFrame:
    """Summarize the landing delays of valid readings by device, including the exact median.

    A clock that is ahead by more than the watermark delay closes every patient's windows early.
    """
    delay = col("value")
    delay_counts = materialize(
        readings.filter(col("device_id").isNotNull())
        .groupBy("device_id", landing_delay().alias("value"))
        .count()
    )
    medians = exact_quantile(delay_counts, ["device_id"], 0.5, bucket_width=1.0)
    return (
        delay_counts.groupBy("device_id")
        .agg(
            F.sum("count").alias("reading_count"),
            F.min(delay).alias("min_delay_seconds"),
            weighted_count_if(delay < 0).alias("ahead_count"),
            weighted_count_if(delay < -windowing.watermark_delay.total_seconds()).alias(
                "far_ahead_count"
            ),
            weighted_count_if(delay > reset_threshold.total_seconds()).alias(
                "reset_count"
            ),
        )
        .join(medians, "device_id")
        .select(
            "device_id",
            "reading_count",
            "min_delay_seconds",
            col("quantile").alias("median_delay_seconds"),
            "ahead_count",
            "far_ahead_count",
            "reset_count",
        )
    )


def find_sensor_dropouts(
    summary: DataFrame, windowing: Windowing = SLIDING
) -> DataFrame:
    """Find maximal runs of consecutive windows in which a vital's mean is ``missing``, or is ``zero``."""
    faults = (
        summary.withColumnsRenamed(
            {mean: vital for vital, mean in MEAN_COLUMNS.items()}
        )
        .unpivot(list(WINDOW_KEY), list(VITALS), "vital", "mean")
        .filter("mean IS NULL OR mean = 0")
        .selectExpr(
            *WINDOW_KEY, "vital", "if(mean IS NULL, 'missing', 'zero') AS fault"
        )
    )
    return find_consecutive_runs(
        faults, [*SERIES_KEY, "vital", "fault"], "window_start", windowing.slide
    ).select(
        *SERIES_KEY,
        "vital",
        col("run_first").alias("spell_start"),
        shift_time("run_last", windowing.length).alias("spell_end"),
        "fault",
        col("run_length").alias("window_count"),
    )


def find_stuck_sensor_periods(
    readings: DataFrame, min_span: timedelta = 2 * MINUTE, min_slots: int = 2
) -> DataFrame:
    """Find periods in which a vital is constant in a device's usable readings, indicating a stuck sensor.

    A five-minute slot is stuck if its values are all equal and cover at least ``min_span``. A period is a run
    of at least ``min_slots`` such slots with the same value. Zeros are handled by `find_sensor_dropouts`.
    """
    keys = ["patient_id", "device_id"]

    def build_stuck_value_struct(vital: str) -> Column:
        measured_at = when(col(vital).isNotNull(), col("event_time"))
        span = micros_between(F.min(measured_at), F.max(measured_at))
        is_stuck = (F.min(vital) == F.max(vital)) & (span >= micros(min_span))
        return struct(
            lit(vital).alias("vital"), when(is_stuck, F.min(vital)).alias("stuck_value")
        )

    stuck_slots = (
        readings.groupBy(
            *keys, floor_time("event_time", SLOT_DURATION).alias("slot_start")
        )
        .agg(array(*map(build_stuck_value_struct, VITALS)).alias("vitals"))
        .select(*keys, "slot_start", inline("vitals"))
        .filter("stuck_value != 0")
    )
    runs = find_consecutive_runs(
        stuck_slots, [*keys, "vital", "stuck_value"], "slot_start", SLOT_DURATION
    )
    return runs.filter(col("run_length") >= min_slots).select(
        *keys,
        "vital",
        col("run_first").alias("spell_start"),
        shift_time("run_last", SLOT_DURATION).alias("spell_end"),
        "stuck_value",
        col("run_length").alias("slot_count"),
    )


def find_split_windows(
    readings: DataFrame, rules: Sequence[Rule] = RULES, windowing: Windowing = SLIDING
) -> DataFrame:
    """Find windows split by a change in reported age group, and evaluate the rules on each merged window."""
    return (
        assign_windows(readings, windowing)
        .groupBy(*WINDOW_KEY)
        .agg(*totals())
        .transform(with_means)
        .groupBy("patient_id", "window_start")
        .agg(
            count("*").alias("group_count"),
            count_if(breaches_any_rule(rules)).alias("flagged_groups"),
            *merge_partial_aggregates(),
        )
        .filter("group_count > 1")
        .transform(with_means)
        .select(
            "patient_id",
            "window_start",
            "group_count",
            "flagged_groups",
            "reading_count",
            rule_name(rules).alias("joined_rule"),
        )
    )


def find_age_mismatches(readings: DataFrame, roster: DataFrame) -> DataFrame:
    """Summarize valid readings whose age group differs from the patient's roster entry as of the event time.

    Readings in an hour with no roster change for the patient all match the same entry, so they are
    pre-aggregated and looked up once. If entries share a timestamp, the minimum ``age_group`` is used.
    """
    roster_entries = roster.filter(col("age_group").isNotNull())
    hours_with_changes = roster_entries.select(
        "patient_id",
        floor_time("listed_at", HOUR).alias("hour"),
        lit(True).alias("changes"),
    ).distinct()
    roster_versions = roster_entries.groupBy(
        "patient_id", col("listed_at").alias("asked_at")
    ).agg(F.min("age_group").alias("listed_age_group"))
    reading_counts = materialize(
        readings.withColumn("hour", floor_time("event_time", HOUR))
        .join(with_join_hint(hours_with_changes), ["patient_id", "hour"], "left")
        .groupBy(
            "patient_id",
            col("age_group").alias("reported_age_group"),
            when(col("changes"), col("event_time"))
            .otherwise(col("hour"))
            .alias("asked_at"),
        )
        .agg(
            count("*").alias("count"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    return (
        as_of_join(
            reading_counts,
            roster_versions,
            ["patient_id"],
            "asked_at",
            "listed_age_group",
        )
        .filter(
            "listed_age_group IS NOT NULL AND reported_age_group IS DISTINCT FROM listed_age_group"
        )
        .groupBy("patient_id", "reported_age_group", "listed_age_group")
        .agg(
            F.sum("count").alias("reading_count"),
            F.min("first").alias("first_event_time"),
            F.max("last").alias("last_event_time"),
        )
    )


def compute_roster_coverage(
    raw_readings: DataFrame, roster: DataFrame, lapse_threshold: timedelta = DAY
) -> DataFrame:
    """Classify each patient in the roster or readings as ``unlisted``, ``silent``, ``lapsed`` or ``reporting``."""
    landing_times = valid_readings(raw_readings).select("patient_id", "landed_at")
    status = (
        when(~col("is_listed"), "unlisted")
        .when(col("reading_count") == 0, "silent")
        .when(
            col("last_landed_at")
            < shift_time(get_latest_landing_time(raw_readings), -lapse_threshold),
            "lapsed",
        )
        .otherwise("reporting")
    )
    return (
        landing_times.unionByName(
            roster.select("patient_id", "listed_at"), allowMissingColumns=True
        )
        .groupBy("patient_id")
        .agg(
            (count("listed_at") > 0).alias("is_listed"),
            count("landed_at").alias("reading_count"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .select("patient_id", status.alias("status"), "reading_count", "last_landed_at")
    )
