"""Threshold rule findings and rule audits."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import rule_audit
from wardlight.operators.rules import evaluate_rules
from wardlight.plans import inputs
from wardlight.schema import WINDOW_KEY
from wardlight.settings import AlertStyle
from wardlight.sources.tables import read_table


def rule_labels_verbose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's five-minute windows that breach a limit, with the matching rule and label."""
    flagged = evaluate_rules(inputs.load_sliding_windows(spark, data_dir))
    return flagged.select(*WINDOW_KEY, "reading_count", "rule_name", "rule_anomaly")


def rule_labels_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings in the brief style, flagging those caused only by a missing vital defaulting to zero."""
    flagged = evaluate_rules(
        inputs.load_sliding_windows(spark, data_dir), style=AlertStyle.BRIEF
    )
    return flagged.select(*WINDOW_KEY, "rule_anomaly", "from_default")


def rule_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each window against every age-specific rule profile in the ``alert_rules`` table."""
    rule_table = read_table(spark, data_dir, "alert_rules")
    return rule_audit.apply_rule_profiles(
        inputs.load_sliding_windows(spark, data_dir), rule_table
    )


def rule_all_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every limit a window breaches, including the diastolic limit and those masked by an earlier rule."""
    return rule_audit.find_all_breaches(inputs.load_sliding_windows(spark, data_dir))


def rule_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows and patients each rule would flag at nearby limits, to help reduce alarm fatigue."""
    return rule_audit.sweep_limits(inputs.load_sliding_windows(spark, data_dir))


def smoothed_away_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangerous readings masked by averaging: peaks above a limit in windows with no finding."""
    return rule_audit.find_masked_peaks(inputs.load_sliding_windows(spark, data_dir))


def cleaning_effect_on_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how findings would change if the monitor set implausible values to null first."""
    return rule_audit.measure_cleaning_effect(
        inputs.load_valid_readings(spark, data_dir)
    )


def rule_detection_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window rules' recall on labelled spikes, alongside the flag rate for unlabelled readings."""
    return rule_audit.compute_spike_recall(inputs.load_valid_readings(spark, data_dir))
