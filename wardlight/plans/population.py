"""Population-level analysis."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators import population
from wardlight.operators.readings import cleaned_readings
from wardlight.operators.windows import summarize_windows
from wardlight.plans import inputs
from wardlight.settings import TUMBLING
from wardlight.sources.parquet import write_and_read
from wardlight.workspace import new_scratch_path


def population_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up mean vitals by age group and day, weighting patients equally regardless of reading count."""
    return population.rollup_vitals(inputs.load_usable_readings(spark, data_dir))


def rule_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of monitored patients with each finding, by age group and day."""
    return population.compute_prevalence(inputs.load_sliding_windows(spark, data_dir))


def vital_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between smoothed vitals per age group, which multivariate detection relies on."""
    return population.compute_correlations(
        summarize_windows(
            cleaned_readings(inputs.load_landed_readings(spark, data_dir)), TUMBLING
        )
    )


def approx_vital_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each vital by age group, as a basis for age-specific limits."""
    return population.estimate_vital_percentiles(
        inputs.load_usable_readings(spark, data_dir)
    )


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily patient sketches and use them to estimate daily, three-day and total distinct counts."""
    sketches = population.build_patient_sketches(
        inputs.load_valid_readings(spark, data_dir)
    )
    return population.estimate_active_patients(
        write_and_read(sketches, new_scratch_path(spark, "patient-sketches"))
    )


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion latency of readings by hour."""
    return population.summarize_landing_delays(
        inputs.load_valid_readings(spark, data_dir)
    )


def clipped_reference_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive reference ranges per age group and vital, using sigma clipping to exclude spikes and episodes."""
    return population.compute_sigma_clipped_ranges(
        inputs.load_usable_readings(spark, data_dir)
    )
