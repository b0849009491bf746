"""Trends in each patient's vitals that fixed thresholds miss."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import trends
from wardlight.plans import inputs


def glucose_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes of more than 30 mg/dL in mean glucose between consecutive five-minute slots."""
    return trends.find_abrupt_glucose_changes(
        inputs.load_usable_readings(spark, data_dir)
    )


def heart_rate_irregularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure differences between consecutive heart rates per device and slot, to screen for arrhythmia."""
    return trends.compute_heart_rate_irregularity(
        inputs.load_usable_readings(spark, data_dir)
    )


def rolling_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trailing five-minute mean of each vital at every reading time, for full-resolution charts."""
    return trends.compute_trailing_means(inputs.load_usable_readings(spark, data_dir))


def time_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time heart rate and glucose spent below, within and above the limits, per patient and day."""
    return trends.compute_time_in_range(inputs.load_usable_readings(spark, data_dir))


def baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers against each patient's trailing 48-hour baseline, even if they are within the standard limits."""
    return trends.find_baseline_outliers(inputs.load_usable_readings(spark, data_dir))
