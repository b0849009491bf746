"""Data quality checks on device readings, and reconciliation against the patient roster."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import quality
from wardlight.plans import inputs
from wardlight.sources.tables import read_table


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable, incomplete, implausible and duplicate readings per device and landing date."""
    return quality.build_quality_report(inputs.load_landed_readings(spark, data_dir))


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landing delays per device to detect clocks that run ahead or were reset."""
    return quality.compute_clock_skew(inputs.load_valid_readings(spark, data_dir))


def sensor_blind_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor dropouts: periods when a vital was missing or zero, making the rules unreliable."""
    return quality.find_sensor_dropouts(inputs.load_sliding_windows(spark, data_dir))


def stuck_sensor_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a device repeats the same value for a vital, which can mask changes from the rules."""
    return quality.find_stuck_sensor_periods(
        inputs.load_usable_readings(spark, data_dir)
    )


def split_age_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows split by a change in a patient's reported age group, with the merged window's finding."""
    return quality.find_split_windows(inputs.load_valid_readings(spark, data_dir))


def roster_age_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported age groups that differ from the patient roster as of the time of the reading."""
    return quality.find_age_mismatches(
        inputs.load_valid_readings(spark, data_dir),
        read_table(spark, data_dir, "patient_roster"),
    )


def roster_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster patients with no readings, who can never raise an alert, and patients missing from the roster."""
    return quality.compute_roster_coverage(
        inputs.load_landed_readings(spark, data_dir),
        read_table(spark, data_dir, "patient_roster"),
    )
