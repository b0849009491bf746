"""Consolidate repeated alerts from overlapping windows into episodes, pages and review lists for caregivers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    expr,
    get,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    when,
)

from wardlight.functions.times import (
    DAY,
    MINUTE,
    micros,
    period_number,
    shift_time,
    utc_date,
)
from wardlight.operators.rules import (
    RULES,
    Rule,
    breaches_any_rule,
    first_breach_outcome,
    rule_name,
)
from wardlight.operators.series import find_consecutive_runs
from wardlight.schema import SERIES_KEY, WINDOW_KEY
from wardlight.settings import SLIDING, Windowing
from wardlight.workspace import materialize

_MINUTES_PER_DAY = DAY // MINUTE
_COOLDOWN_KEY = ("patient_id", "rule_name")


def find_episodes(
    summary: DataFrame, rules: Sequence[Rule] = RULES, windowing: Windowing = SLIDING
) -> DataFrame:
    """Merge consecutive windows with the same finding into episodes, and report each episode's worst mean."""
    # Negate the measure for lower limits so that the worst value is always the maximum.
    flagged = summary.filter(breaches_any_rule(rules)).select(
        *WINDOW_KEY,
        rule_name(rules).alias("rule_name"),
        first_breach_outcome(lambda rule: 1 if rule.is_upper else -1, rules).alias(
            "sign"
        ),
        first_breach_outcome(
            lambda rule: rule.measure if rule.is_upper else f"-{rule.measure}", rules
        ).alias("severity"),
    )
    runs = find_consecutive_runs(
        flagged,
        [*SERIES_KEY, "rule_name"],
        "window_start",
        windowing.slide,
        ["sign", "severity"],
    )
    return runs.select(
        *SERIES_KEY,
        col("run_first").alias("episode_start"),
        shift_time("run_last", windowing.length).alias("episode_end"),
        "rule_name",
        col("run_length").alias("window_count"),
        (col("sign") * col("severity")).alias("worst_value"),
    )


def apply_alert_cooldown(
    summary: DataFrame, rules: Sequence[Rule] = RULES, cooldown: timedelta = 15 * MINUTE
) -> DataFrame:
    """Return the findings to page, suppressing the same patient and rule for ``cooldown`` after each page.

    Whether a window is paged depends on all earlier pages, but days can still be processed in parallel: the only
    state carried between days is the cooldown remaining at midnight. Windows must start on whole minutes.
    ``covered_windows`` is the number of windows that each page represents.
    """
    if not MINUTE <= cooldown <= DAY or cooldown % MINUTE:
        raise ValueError(
            "the cooldown must be a whole number of minutes, from one minute to one day"
        )
    cooldown_minutes = cooldown // MINUTE
    minute_of_day = pmod(
        period_number("window_start", MINUTE), lit(_MINUTES_PER_DAY)
    ).cast("int")
    daily_findings = materialize(
        summary.filter(breaches_any_rule(rules))
        .groupBy(
            "patient_id",
            rule_name(rules).alias("rule_name"),
            period_number("window_start", DAY).alias("day"),
            minute_of_day.alias("minute"),
        )
        .count()
        .groupBy(*_COOLDOWN_KEY, "day")
        .agg(sort_array(collect_list(struct("minute", "count"))).alias("starts"))
    )
    previous_page_minute = coalesce("silenced", lit(0)) - cooldown_minutes
    page_minutes = aggregate(
        "starts.minute",
        array(previous_page_minute),
        lambda pages, minute: when(
            minute >= pages[0] + cooldown_minutes, concat(array(minute), pages)
        ).otherwise(pages),
    )
    latest_page_minute = F.filter(
        "pages", lambda page_minute: page_minute <= col("minute")
    )[0]
    page_time = timestamp_micros(
        (col("day") * _MINUTES_PER_DAY + latest_page_minute) * micros(MINUTE)
    )
    return (
        daily_findings.join(
            _compute_cooldown_carryover(daily_findings, cooldown_minutes),
            [*_COOLDOWN_KEY, "day"],
            "left",
        )
        .withColumn("pages", page_minutes)
        .select(*_COOLDOWN_KEY, "day", "pages", inline("starts"))
        .groupBy(*_COOLDOWN_KEY, page_time.alias("window_start"))
        .agg(F.sum("count").alias("covered_windows"))
    )


def _compute_cooldown_carryover(
    daily_findings: DataFrame, cooldown_minutes: int
) -> DataFrame:
    """Compute the cooldown minutes (``silenced``) carried into each day after a finding shortly before midnight.

    Each day with such a finding is reduced to ``hand_over``, a lookup array from every possible incoming carryover
    to the outgoing carryover. Only these small arrays are then processed sequentially.
    """

    def compute_carry_out(carry_in: Column) -> Column:
        cooldown_end = aggregate(
            "starts.minute",
            carry_in,
            lambda acc, minute: when(
                minute >= acc, minute + cooldown_minutes
            ).otherwise(acc),
        )
        return greatest(cooldown_end - _MINUTES_PER_DAY, lit(0))

    def prepend_carryover(carryovers: Column, day_entry: Column) -> Column:
        latest = get(carryovers, 0)
        carry_in = when(
            latest["day"] == day_entry["day"], latest["silenced"]
        ).otherwise(0)
        next_carryover = struct(
            (day_entry["day"] + 1).alias("day"),
            get(day_entry["hand_over"], carry_in).alias("silenced"),
        )
        return concat(array(next_carryover), carryovers)

    initial_carryovers = array().cast("array<struct<day: bigint, silenced: int>>")
    return (
        daily_findings.filter(
            array_max("starts.minute") > _MINUTES_PER_DAY - cooldown_minutes
        )
        .withColumn(
            "hand_over",
            transform(sequence(lit(0), lit(cooldown_minutes - 1)), compute_carry_out),
        )
        .groupBy(*_COOLDOWN_KEY)
        .agg(sort_array(collect_list(struct("day", "hand_over"))).alias("eves"))
        .select(
            *_COOLDOWN_KEY,
            inline(aggregate("eves", initial_carryovers, prepend_carryover)),
        )
    )


def count_findings_by_rule(
    summary: DataFrame, key: Sequence[str], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Count total and flagged windows per ``window_date`` and key. ``by_rule`` is an array of counts in rule order."""
    rule_counts_sql = ", ".join(
        f"count_if(place = {rule_index})" for rule_index in range(len(rules))
    )
    return (
        summary.withColumn("place", first_breach_outcome(rules.index, rules))
        .groupBy(utc_date("window_start").alias("window_date"), *key)
        .agg(
            count("*").alias("window_count"),
            count("place").alias("flagged_windows"),
            expr(f"array({rule_counts_sql})").alias("by_rule"),
        )
    )


def build_review_list(
    summary: DataFrame, rules: Sequence[Rule] = RULES, top_n: int = 20
) -> DataFrame:
    """Return each day's ``top_n`` patients by flagged window count, with the rule each breached most often."""
    rank_window = Window.partitionBy("window_date").orderBy(
        desc("flagged_windows"), "patient_id"
    )
    main_rule_position = array_position("by_rule", array_max("by_rule")).cast("int")
    return (
        count_findings_by_rule(summary, ["patient_id"], rules)
        .filter("flagged_windows > 0")
        .select(
            "window_date",
            row_number().over(rank_window).alias("review_rank"),
            "patient_id",
            "flagged_windows",
            "window_count",
            element_at(lit([rule.name for rule in rules]), main_rule_position).alias(
                "main_rule"
            ),
        )
        .filter(col("review_rank") <= top_n)
    )
