"""Models trained on the readings. Supervised models use the latest landing date as the test set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlight.models.clusters import cluster_patients
from wardlight.models.next_slot import forecast_glucose, predict_breaches
from wardlight.models.spikes import classify_spikes
from wardlight.plans import inputs
from wardlight.workspace import new_scratch_path


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four physiological profiles and return each patient's mean vitals and cluster."""
    return cluster_patients(inputs.load_usable_readings(spark, data_dir))


def spike_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and predict the spike type, if any, of each reading from the latest day."""
    readings = inputs.load_usable_readings(spark, data_dir)
    is_test = col("landed_at") >= inputs.get_latest_day_start(spark, data_dir)
    return classify_spikes(
        readings.filter(~is_test),
        readings.filter(is_test),
        new_scratch_path(spark, "spike-model"),
    )


def breach_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that a patient currently within limits breaches a rule in the next five minutes."""
    cutoff = inputs.get_latest_day_start(spark, data_dir)
    return predict_breaches(
        inputs.load_usable_readings(spark, data_dir),
        cutoff,
        new_scratch_path(spark, "breach-model"),
    )


def glucose_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each patient's mean glucose over the next five minutes."""
    cutoff = inputs.get_latest_day_start(spark, data_dir)
    return forecast_glucose(
        inputs.load_usable_readings(spark, data_dir),
        cutoff,
        new_scratch_path(spark, "glucose-model"),
    )
