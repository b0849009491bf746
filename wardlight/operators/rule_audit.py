"""Rule audits: recall, masked breaches and what-if analysis of alternative rules and limits."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from wardlight.functions.text import quote_literal
from wardlight.functions.times import period_number
from wardlight.functions.values import weighted_count_if, nan_to_null
from wardlight.operators.keyed import first_per_key, null_safe_join, with_join_hint
from wardlight.operators.readings import plausible_values
from wardlight.operators.rules import (
    RULES,
    Rule,
    breaches_any_rule,
    build_diastolic_rule,
    first_breach_outcome,
    build_monitor_rules,
    rule_name_or_none,
)
from wardlight.operators.windows import summarize_windows
from wardlight.schema import MEAN_COLUMNS, PEAK_COLUMNS, SERIES_KEY, WINDOW_KEY
from wardlight.settings import DEFAULT_LIMITS, SLIDING, Limits

# The rule that each type of labelled spike is expected to trigger.
EXPECTED_RULES = {
    "Arrhythmia": "Tachycardia",
    "Glucose Spike": "Hyperglycemia",
    "Hypertensive Crisis": "Hypertensive Crisis",
}


def find_all_breaches(summary: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Return one row per window and breached limit, including diastolic; ``is_reported`` marks the finding."""
    enforced_rules = build_monitor_rules(limits)
    stack_args = ", ".join(
        f"{priority}, {quote_literal(rule.name)}, {rule.measure}, {rule.is_broken()}"
        for priority, rule in enumerate(
            (*enforced_rules, build_diastolic_rule(limits)), start=1
        )
    )
    reported_priority = first_breach_outcome(
        lambda rule: enforced_rules.index(rule) + 1, enforced_rules
    )
    return (
        summary.selectExpr(
            "*",
            f"stack({len(enforced_rules) + 1}, {stack_args}) AS (priority, rule_name, measured_value, is_broken)",
        )
        .filter("is_broken")
        .select(
            *WINDOW_KEY,
            "priority",
            "rule_name",
            "measured_value",
            reported_priority.eqNullSafe(col("priority")).alias("is_reported"),
        )
    )


def find_masked_peaks(summary: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find peaks above their vital's upper limit in windows whose means breach no rule."""
    upper_limits = {rule.measure: rule.limit for rule in rules if rule.is_upper}
    peaks = [
        struct(
            lit(vital).alias("vital"),
            col(peak).alias("peak_value"),
            col(MEAN_COLUMNS[vital]).alias("mean_value"),
            (col(peak) > upper_limits[MEAN_COLUMNS[vital]]).alias("is_over"),
        )
        for vital, peak in PEAK_COLUMNS.items()
        if MEAN_COLUMNS[vital] in upper_limits
    ]
    return (
        summary.filter(~breaches_any_rule(rules))
        .select(*WINDOW_KEY, inline(array(*peaks)), "reading_count")
        .filter("is_over")
        .drop("is_over")
    )


def apply_rule_profiles(summary: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return the first breached rule, by priority and id, for each window and profile in ``rule_table``.

    A rule with a null age group applies to all groups. One with an unknown measure or comparison, or without
    a limit, never matches. As long as the rules can be broadcast, the windows are not shuffled again.
    """
    measures = [*MEAN_COLUMNS.values(), *PEAK_COLUMNS.values()]
    value = col("measured_value")
    limit = nan_to_null("limit_value")
    comparison = col("comparison")
    # Resolve measure names and operators once per rule so that the per-window comparisons are numeric.
    rules = rule_table.withColumnRenamed("age_group", "rule_age_group").withColumns(
        {
            "measure": array_position(lit(measures), col("measure_name")) - 1,
            "upper": when(comparison == ">", limit),
            "lower": when(comparison == "<", limit),
        }
    )
    matches_age_group = col("rule_age_group").isNull() | (
        col("rule_age_group") == col("age_group")
    )
    breaches = (
        summary.select(
            *WINDOW_KEY, posexplode(array(*measures)).alias("measure", "measured_value")
        )
        .join(with_join_hint(rules), "measure")
        .filter(((value > col("upper")) | (value < col("lower"))) & matches_age_group)
    )
    first_breaches = first_per_key(
        breaches, ["window_start", *SERIES_KEY, "profile"], ["priority", "rule_id"]
    )
    return first_breaches.select(
        "profile", *WINDOW_KEY, "rule_id", "rule_name", "measured_value"
    )


def sweep_limits(
    summary: DataFrame, rules: Sequence[Rule] = RULES, max_offset: int = 10
) -> DataFrame:
    """Count windows and patients each rule alone would flag at every integer limit within ``max_offset`` of its own.

    A window that breaches a limit also breaches all less extreme ones, so it is counted once, under its range
    of breached limits. Only the per-patient counts are then exploded across those limits.
    """
    ranges = {
        rule: (round(rule.limit) - max_offset, round(rule.limit) + max_offset)
        for rule in rules
    }
    breach_sql = ", ".join(
        f"{quote_literal(rule.name)}, {_breached_limit_range(rule, *ranges[rule])}"
        for rule in rules
    )
    grid_sql = ", ".join(
        f"{quote_literal(rule.name)}, {low}, {high}"
        for rule, (low, high) in ranges.items()
    )
    per_patient_counts = (
        summary.selectExpr(
            "patient_id", f"stack({len(rules)}, {breach_sql}) AS (rule_name, low, high)"
        )
        .filter("low <= high")
        .groupBy("patient_id", "rule_name", "low", "high")
        .count()
    )
    zero_counts = summary.sparkSession.sql(
        f"SELECT stack({len(rules)}, {grid_sql}) AS (rule_name, low, high), 0L AS count"
    )
    return (
        per_patient_counts.unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("limit_value", explode(sequence("low", "high")))
        .groupBy("rule_name", "limit_value")
        .agg(
            F.sum("count").alias("window_count"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )


def _breached_limit_range(rule: Rule, low: int, high: int) -> str:
    """Return SQL for the first and last integer limits in ``[low, high]`` a window breaches; first > last if none."""
    if rule.is_upper:
        return (
            f"{low}, int(ceil(least(greatest({rule.value()}, {low}), {high + 1}))) - 1"
        )
    return f"int(floor(greatest(least({rule.value()}, {high}), {low - 1}))) + 1, {high}"


def measure_cleaning_effect(
    readings: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count windows and patients by finding before and after range cleaning, in one pass over valid readings."""
    cleaned_means = {
        f"cleaned_{MEAN_COLUMNS[vital]}": avg(cleaned_value)
        for vital, cleaned_value in plausible_values().items()
    }
    cleaned_rules = [
        (
            replace(rule, measure=cleaned_col)
            if (cleaned_col := f"cleaned_{rule.measure}") in cleaned_means
            else rule
        )
        for rule in rules
    ]
    return (
        summarize_windows(readings, **cleaned_means)
        .groupBy(
            rule_name_or_none(rules).alias("raw_rule"),
            rule_name_or_none(cleaned_rules).alias("cleaned_rule"),
        )
        .agg(
            count("*").alias("window_count"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )


def compute_spike_recall(
    readings: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count valid readings in any flagged window, and in one flagged by the expected rule, per ``anomaly_type``.

    Both sides of the join are pre-aggregated by series and minute, with the triggered rules stored as a bitmask.
    """
    rule_bits = {rule.name: 1 << index for index, rule in enumerate(rules)}
    first_minute = period_number("window_start", SLIDING.slide)
    minutes = sequence(
        first_minute, first_minute + (SLIDING.length // SLIDING.slide - 1)
    )
    flagged_minutes = (
        summarize_windows(readings)
        .filter(breaches_any_rule(rules))
        .withColumn("minute", explode(minutes))
        .groupBy(*SERIES_KEY, "minute")
        .agg(
            bit_or(
                first_breach_outcome(lambda rule: rule_bits[rule.name], rules)
            ).alias("fired")
        )
    )
    labelled_minutes = readings.groupBy(
        *SERIES_KEY,
        period_number("event_time", SLIDING.slide).alias("minute"),
        "anomaly_type",
    ).count()
    expected_bit = coalesce(
        *(
            when(col("anomaly_type") == label, rule_bits.get(name, 0))
            for label, name in EXPECTED_RULES.items()
        )
    )
    fired_mask = col("fired")
    return (
        null_safe_join(
            labelled_minutes, flagged_minutes, [*SERIES_KEY, "minute"], "left"
        )
        .groupBy("anomaly_type")
        .agg(
            F.sum("count").alias("reading_count"),
            weighted_count_if(fired_mask.isNotNull()).alias("caught_count"),
            weighted_count_if(fired_mask.bitwiseAND(expected_bit) != 0).alias(
                "expected_count"
            ),
        )
        .withColumn("caught_share", col("caught_count") / col("reading_count"))
    )
