"""Isolation Forest diagnostics: threshold estimation, comparison with rules, score drift and explanations."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from wardlight.functions.text import render_template, format_one_decimal
from wardlight.functions.times import utc_date
from wardlight.models.forest import (
    Forest,
    fit_and_score,
    with_anomaly_flags,
    with_anomaly_scores,
)
from wardlight.operators.population import PERCENTILE_ACCURACY
from wardlight.operators.rules import RULES, Rule, breaches_any_rule, rule_name_or_none
from wardlight.schema import FEATURES, MEAN_COLUMNS, WINDOW_KEY
from wardlight.settings import DEFAULT_FOREST_SETTINGS, ForestSettings
from wardlight.workspace import scratch


def estimate_thresholds(
    scored: DataFrame, percentages: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Return an approximate threshold and the exact count of scores below it for each contamination rate.

    Scans ``scored`` twice and avoids sorting it.
    """
    scores = scored.filter("is_scored").select("anomaly_score")
    fractions = [percentage / 100 for percentage in percentages]
    thresholds = scores.agg(
        percentile_approx("anomaly_score", fractions, PERCENTILE_ACCURACY)
    ).first()[0]
    threshold_stats = [
        struct(
            lit(percentage).alias("contamination_pct"),
            F.count("*").alias("scored_count"),
            lit(threshold).cast("double").alias("score_cut"),
            count_if(col("anomaly_score") < threshold).alias("flagged_count"),
        )
        for percentage, threshold in zip(
            percentages, thresholds or [None] * len(percentages), strict=True
        )
    ]
    return scores.select(inline(array(*threshold_stats))).filter("scored_count > 0")


def compare_with_rules(
    detections: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Aggregate the forest's scores and flags by triggered rule and ``has_spike``."""
    return detections.groupBy(
        rule_name_or_none(rules).alias("rule_name"), "has_spike"
    ).agg(
        F.count("*").alias("window_count"),
        count_if("is_scored").alias("scored_count"),
        count_if("is_ml_anomaly").alias("model_hits"),
        expr("avg(anomaly_score) FILTER (WHERE is_scored) AS mean_score"),
    )


def train_and_save(
    summary: DataFrame,
    path: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    num_bins: int = 200,
) -> bool:
    """Fit and save a forest with its threshold and training score histogram.

    Return ``False`` without saving if there are too few windows.
    """
    with scratch(summary.sparkSession) as materializer:
        forest, scored = fit_and_score(summary, settings, materializer)
        if forest is None:
            return False
        bin_counts = dict(
            scored.filter("is_scored").groupBy(_score_bin(num_bins)).count().collect()
        )
    replace(
        forest, score_counts=[bin_counts.get(index, 0) for index in range(num_bins)]
    ).save(summary.sparkSession, path)
    return True


def _score_bin(num_bins: int) -> Column:
    return floor((col("anomaly_score") + 1) * num_bins).cast("int").alias("bin")


def compute_score_drift(summary: DataFrame, forest: Forest | None) -> DataFrame:
    """Compare the score distribution for each date in ``summary`` with the forest's training distribution.

    ``drift`` is the Kolmogorov-Smirnov distance between the two score histograms: 0 if they are identical, 1 if
    they do not overlap. Refit the forest if drift persists or the flagged share is far from the contamination rate.
    The result is empty if there is no forest.
    """
    if forest and not forest.score_counts:
        raise ValueError(
            "this forest was saved without the histogram of its training scores"
        )
    detections = with_anomaly_flags(with_anomaly_scores(summary, forest), forest)
    cumulative_counts = np.cumsum([0, *(forest.score_counts if forest else ())])
    score_bin = _score_bin(len(cumulative_counts) - 1)
    training_cdf = lit(cumulative_counts / max(cumulative_counts[-1], 1))

    date_window = Window.partitionBy("window_date")
    count = col("count")
    running_count = F.sum(count).over(date_window.orderBy("bin"))
    total = F.sum(count).over(date_window)
    cdf_distance = greatest(
        running_count / total - get(training_cdf, col("bin") + 1),
        get(training_cdf, "bin") - (running_count - count) / total,
    )
    return (
        detections.filter("is_scored")
        .groupBy(utc_date("window_start").alias("window_date"), score_bin)
        .agg(
            F.count("*").alias("count"),
            F.sum("anomaly_score").alias("sum"),
            count_if("is_ml_anomaly").alias("hits"),
        )
        .withColumn("gap", cdf_distance)
        .groupBy("window_date")
        .agg(
            F.sum(count).alias("scored_count"),
            (F.sum("sum") / F.sum(count)).alias("mean_score"),
            (F.sum("hits") / F.sum(count)).alias("flagged_share"),
            F.max("gap").alias("drift"),
        )
    )


def explain_anomalies(
    scored: DataFrame,
    forest: Forest | None,
    rules: Sequence[Rule] = RULES,
    min_share: float = 0.2,
) -> DataFrame:
    """Compute feature attributions for windows that the forest flags but that breach no rule.

    Each vital in turn is replaced with its baseline (the mean over unflagged windows) and the window is rescored.
    A vital's share is its fraction of the total score gain from these replacements. The result reports the vital
    with the largest share, and ``reasons`` describes it along with any others whose share exceeds ``min_share``.
    """
    detections = with_anomaly_flags(scored, forest)
    features = forest.features if forest else FEATURES
    inlier_means = (
        detections.filter("is_scored AND NOT is_ml_anomaly")
        .agg(*map(avg, features))
        .first()
    )
    baselines = {
        feature: F.round(lit(mean).cast("double"), 1)
        for feature, mean in zip(features, inlier_means, strict=True)
    }
    vital_by_feature = {feature: vital for vital, feature in MEAN_COLUMNS.items()}

    def build_attribution(feature: str) -> Column:
        ablated_features = [
            baselines[feature] if other == feature else other for other in features
        ]
        gain = (
            forest.score(ablated_features) - col("anomaly_score")
            if forest
            else lit(0.0)
        )
        return struct(
            greatest(gain, lit(0.0)).alias("gain"),
            F.abs(
                try_divide(col(feature) - baselines[feature], baselines[feature])
            ).alias("departure"),
            lit(vital_by_feature[feature]).alias("vital"),
            when(col(feature) > baselines[feature], "high")
            .otherwise("low")
            .alias("direction"),
            col(feature).alias("value"),
            baselines[feature].alias("typical"),
        )

    template_fields = {
        "vital": "cause.vital",
        "direction": "cause.direction",
        "value": format_one_decimal("cause.value"),
        "typical": format_one_decimal("cause.typical"),
    }
    reason_sql = render_template(
        "{vital} {direction} at {value} (typically {typical})",
        template_fields.__getitem__,
    )
    top_causes_sql = f"filter(causes, (cause, place) -> place = 0 OR cause.gain > {min_share} * total_gain)"
    return (
        detections.filter(col("is_ml_anomaly") & ~breaches_any_rule(rules))
        .withColumn(
            "causes", sort_array(array(*map(build_attribution, features)), asc=False)
        )
        .withColumn(
            "total_gain",
            expr("aggregate(causes.gain, 0D, (total, gain) -> total + gain)"),
        )
        .selectExpr(
            *WINDOW_KEY,
            "anomaly_score",
            "causes[0].vital AS main_vital",
            "causes[0].direction AS direction",
            "causes[0].value AS measured_value",
            "causes[0].typical AS typical_value",
            "coalesce(try_divide(causes[0].gain, total_gain), 0D) AS main_share",
            f"array_join(transform({top_causes_sql}, cause -> {reason_sql}), '; ') AS reasons",
        )
    )
