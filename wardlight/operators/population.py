"""Population-level statistics. There are few, very large groups, so all aggregations run in two stages."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    covar_pop,
    expr,
    get,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from wardlight.functions.times import HOUR, floor_time, utc_date
from wardlight.functions.values import is_finite, has_variance
from wardlight.operators.keyed import null_safe_join, choose_join_strategy
from wardlight.operators.quality import landing_delay
from wardlight.operators.readings import unpivot_vitals
from wardlight.operators.rules import RULES, Rule
from wardlight.operators.triage import count_findings_by_rule
from wardlight.schema import FEATURES, MEAN_COLUMNS, SERIES_KEY
from wardlight.settings import SLIDING, Windowing
from wardlight.workspace import materialize

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# HyperLogLog (HLL) sketches with 2^14 registers count distinct patients with a standard error of 0.8%.
_SKETCH_BITS = 14


def rollup_vitals(readings: DataFrame) -> DataFrame:
    """Compute mean vitals by age group and date, with subtotals. Patient-days are weighted equally."""
    group_level = get(
        lit(["age_date", "age", "date", "all"]), grouping_id().cast("int")
    )
    return (
        readings.groupBy(*SERIES_KEY, utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("reading_count"),
            *(avg(vital).alias(mean) for vital, mean in MEAN_COLUMNS.items()),
        )
        .cube("age_group", "event_date")
        .agg(
            group_level.alias("group_level"),
            count_distinct("patient_id").alias("patient_count"),
            F.count("*").alias("patient_days"),
            F.sum("reading_count").alias("reading_count"),
            *(avg(mean).alias(mean) for mean in MEAN_COLUMNS.values()),
        )
        .selectExpr("group_level", "* EXCEPT (group_level)")
    )


def compute_prevalence(summary: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute the fraction of monitored patients with each finding, by date and age group."""
    rule_aggregates = [
        struct(
            lit(rule.name).alias("rule_name"),
            expr(f"sum(by_rule[{index}]) AS flagged_windows"),
            expr(f"count_if(by_rule[{index}] > 0) AS flagged_patients"),
        )
        for index, rule in enumerate(rules)
    ]
    return (
        count_findings_by_rule(summary, SERIES_KEY, rules)
        .groupBy("window_date", "age_group")
        .agg(
            array(*rule_aggregates).alias("per_rule"),
            F.count("*").alias("monitored_patients"),
        )
        .select("window_date", "age_group", inline("per_rule"), "monitored_patients")
        .filter("flagged_windows > 0")
        .withColumn("prevalence", col("flagged_patients") / col("monitored_patients"))
    )


def compute_correlations(
    summary: DataFrame, features: Sequence[str] = FEATURES, min_windows: int = 3
) -> DataFrame:
    """Compute each feature pair's Pearson correlation by age group, over windows where both values are finite."""
    pairs = list(combinations(features, 2))
    stack_args = ", ".join(f"{index}, {a}, {b}" for index, (a, b) in enumerate(pairs))
    both_finite = is_finite("a") & is_finite("b")
    stddev_a = stddev_pop("a")
    stddev_b = stddev_pop("b")
    is_defined = (
        (F.count("a") >= min_windows)
        & has_variance(F.max("a"), stddev_a)
        & has_variance(F.max("b"), stddev_b)
    )
    return (
        summary.selectExpr(
            "age_group", f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
        )
        .withColumns({name: when(both_finite, col(name)) for name in ("a", "b")})
        .groupBy("age_group", "pair")
        .agg(
            get(lit([a for a, _ in pairs]), "pair").alias("feature_a"),
            get(lit([b for _, b in pairs]), "pair").alias("feature_b"),
            F.count("a").alias("window_count"),
            when(
                is_defined, try_divide(covar_pop("a", "b"), stddev_a * stddev_b)
            ).alias("correlation"),
        )
        .drop("pair")
    )


def _approx_percentile_columns(percentiles: Mapping[str, float]) -> list[Column]:
    """Return named approximate percentiles of ``value``, all computed from one mergeable sketch."""
    estimates = percentile_approx(
        "value", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(percentiles)]


def estimate_vital_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate percentiles of each vital by age group."""
    percentiles = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    grouped = unpivot_vitals(readings, ["age_group"]).groupBy("age_group", "vital")
    return grouped.agg(
        F.count("*").alias("value_count"), *_approx_percentile_columns(percentiles)
    )


def summarize_landing_delays(
    readings: DataFrame, windowing: Windowing = SLIDING
) -> DataFrame:
    """Summarize the landing delays of valid readings by hour, counting those that exceed the watermark delay."""
    return (
        readings.withColumn("value", landing_delay())
        .groupBy(floor_time("landed_at", HOUR).alias("landed_hour"))
        .agg(
            F.count("*").alias("reading_count"),
            count_if(col("value") > windowing.watermark_delay.total_seconds()).alias(
                "over_watermark_count"
            ),
            F.max("value").alias("max_seconds"),
            *_approx_percentile_columns(
                {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
            ),
        )
    )


def build_patient_sketches(readings: DataFrame) -> DataFrame:
    """Count valid readings and build a mergeable HLL sketch, ``patients``, for each event date."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids.
    return readings.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count("*").alias("reading_count"),
        hll_sketch_agg(xxhash64("patient_id"), _SKETCH_BITS).alias("patients"),
    )


def estimate_active_patients(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling three-day and cumulative distinct patient counts from one sketch per date."""
    date_window = Window.orderBy(unix_date("event_date"))

    def estimate_distinct_since(day_offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("patients").over(date_window.rangeBetween(day_offset, 0))
        )

    return sketches.select(
        "event_date",
        "reading_count",
        estimate_distinct_since(0).alias("patients_day"),
        estimate_distinct_since(-2).alias("patients_3_days"),
        estimate_distinct_since(Window.unboundedPreceding).alias("patients_to_date"),
    )


def compute_sigma_clipped_ranges(
    readings: DataFrame, num_stddevs: float = 3, max_iterations: int = 20
) -> DataFrame:
    """Compute normal ranges by age group and vital using iterative sigma clipping.

    Each iteration drops values more than ``num_stddevs`` standard deviations from the mean of the remaining
    values. The readings are scanned once; iterations run on the counts of distinct values, and only for
    groups that have not converged.
    """
    keys = ["age_group", "vital"]
    counts = materialize(
        unpivot_vitals(readings, ["age_group"]).groupBy(*keys, "value").count()
    )
    value = col("value")
    count = col("count")
    centre = col("centre")
    # Centre the moments on the previous mean to avoid catastrophic cancellation in the variance.
    offset = F.sum((value - centre) * count) / F.sum(count)
    variance = (
        F.sum((value - centre) * (value - centre) * count) / F.sum(count)
        - offset * offset
    )
    is_constant = F.min(value) == F.max(value)
    mean = when(is_constant, F.min(value)).otherwise(
        F.sum(value * count) / F.sum(count)
    )
    half_width = when(is_constant, 0.0).otherwise(
        num_stddevs * sqrt(greatest(variance, lit(0.0)))
    )
    low, high = mean - half_width, mean + half_width
    aggregates = [
        F.min("value_count").alias("value_count"),
        F.sum(count).alias("kept_count"),
        mean.alias("kept_mean"),
        low.alias("range_low"),
        high.alias("range_high"),
        greatest(low, F.min(value)).alias("keep_from"),
        least(high, F.max(value)).alias("keep_to"),
        (is_finite(half_width) & ((F.min(value) < low) | (F.max(value) > high))).alias(
            "has_outliers"
        ),
    ]
    unconverged = counts.groupBy(*keys).agg(
        F.sum(count).alias("value_count"),
        mean.alias("centre"),
        F.min(value).alias("keep_from"),
        F.max(value).alias("keep_to"),
    )
    # The set of unconverged groups can only shrink, so choose the join strategy once.
    strategy = choose_join_strategy(unconverged)
    results = []
    for iteration in range(max_iterations + 1):
        inliers = null_safe_join(counts, unconverged.hint(strategy), keys).filter(
            "value BETWEEN keep_from AND keep_to"
        )
        stats = materialize(
            inliers.groupBy(*keys).agg(lit(iteration).alias("rounds"), *aggregates)
        )
        results.append(
            stats if iteration == max_iterations else stats.filter("NOT has_outliers")
        )
        unconverged = stats.filter("has_outliers").selectExpr(
            *keys, "value_count", "kept_mean AS centre", "keep_from", "keep_to"
        )
        if unconverged.isEmpty():
            break
    return reduce(DataFrame.unionByName, results).select(
        *keys,
        "value_count",
        "kept_count",
        "rounds",
        "kept_mean",
        "range_low",
        "range_high",
    )
