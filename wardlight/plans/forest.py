"""Queries for multivariate anomaly detection, which finds combinations of vitals that per-vital thresholds miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wardlight.functions.times import DAY, shift_time
from wardlight.models import forest, forest_audit
from wardlight.models.scaling import compute_z_scores
from wardlight.operators.assessment import counters, fuse
from wardlight.operators.readings import valid_readings
from wardlight.operators.rules import rule_name
from wardlight.operators.windows import summarize_windows
from wardlight.plans import inputs
from wardlight.schema import FEATURES, WINDOW_KEY
from wardlight.settings import TUMBLING
from wardlight.sources import folders
from wardlight.sources.parquet import write_and_read
from wardlight.sources.tables import stream_table
from wardlight.streaming.queries import await_all
from wardlight.streaming.windows import LiveWindows
from wardlight.workspace import materialize, new_scratch_path, scratch

MODEL_PATH_CONF = "spark.wardlight.forest.path"

_DETECTION_COLUMNS = ("is_scored", "anomaly_score", "is_ml_anomaly")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the five mean features to z-scores across all complete windows."""
    complete_windows = materialize(
        _load_features(spark, data_dir).filter(forest.is_complete())
    )
    z_scores = zip(FEATURES, compute_z_scores(complete_windows, FEATURES), strict=True)
    return complete_windows.select(
        *WINDOW_KEY, *(z.alias(name.replace("avg_", "z_")) for name, z in z_scores)
    )


def forest_fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an Isolation Forest on the windows of all patients, save it, and describe the saved trees."""
    model_path = new_scratch_path(spark, "forest")
    with scratch(spark) as persist:
        if model := forest.fit_forest(persist(_load_features(spark, data_dir))):
            model.save(spark, model_path)
    return forest.describe_forest(spark, model_path)


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's anomaly score and flag the most anomalous 5%."""
    with scratch(spark) as persist:
        return materialize(
            forest.detect_anomalies(
                _load_features(spark, data_dir), keep=persist
            ).select(*WINDOW_KEY, *_DETECTION_COLUMNS)
        )


def forest_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tumbling windows with a separate forest per patient to detect patient-specific anomalies."""
    windows = summarize_windows(
        inputs.load_valid_readings(spark, data_dir), TUMBLING
    ).select(*WINDOW_KEY, *FEATURES)
    return forest.detect_anomalies_by_group(windows, ["patient_id"]).select(
        *WINDOW_KEY, *_DETECTION_COLUMNS
    )


def forest_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor's per-batch detection on historical data, fitting a new forest on each hour's updated windows."""
    return _detect_hourly(spark, data_dir).select(
        "batch_hour", *WINDOW_KEY, "reading_count", *_DETECTION_COLUMNS
    )


def batch_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monitor's counters for each hourly batch of `forest_per_batch`."""
    hourly_counters = (
        fuse(_detect_hourly(spark, data_dir), rule_name())
        .groupBy("batch_hour")
        .agg(*counters())
    )
    return write_and_read(hourly_counters, new_scratch_path(spark, "counters"))


def forest_approx_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score thresholds at several contamination rates, for datasets too large to sort."""
    with scratch(spark) as persist:
        windows = persist(_load_features(spark, data_dir))
        scores = forest.with_anomaly_scores(windows, forest.fit_forest(windows)).select(
            "is_scored", "anomaly_score"
        )
        return materialize(forest_audit.estimate_thresholds(persist(scores)))


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forest and rule detections with each other and with the labelled spikes."""
    windows = summarize_windows(
        inputs.load_valid_readings(spark, data_dir), has_spike=count("anomaly_type") > 0
    )
    with scratch(spark) as persist:
        detections = forest.detect_anomalies(
            windows.select(*WINDOW_KEY, *FEATURES, "has_spike"), keep=persist
        )
        return materialize(forest_audit.compare_with_rules(detections))


def forest_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain to caregivers which vitals caused the forest to flag a window that breached no rule."""
    with scratch(spark) as persist:
        model, scored = forest.fit_and_score(
            _load_features(spark, data_dir), keep=persist
        )
        return materialize(forest_audit.explain_anomalies(scored, model))


def forest_score_drift(
    spark: SparkSession, data_dir: str, model_path: str | None = None, age_days: int = 3
) -> DataFrame:
    """Measure the daily drift of a saved forest's scores from its training scores, to decide when to retrain.

    The model is loaded from ``model_path``, falling back to the ``spark.wardlight.forest.path`` session config.
    If neither is set, a model is first trained on the windows before the latest ``age_days`` days and saved.
    """
    windows = _load_features(spark, data_dir)
    if not (model_path := model_path or spark.conf.get(MODEL_PATH_CONF, None)):
        model_path = new_scratch_path(spark, "forest")
        training_cutoff = shift_time(
            inputs.get_latest_day_start(spark, data_dir), (1 - age_days) * DAY
        )
        forest_audit.train_and_save(
            windows.filter(col("window_start") < training_cutoff), model_path
        )
    elif not folders.exists(spark, model_path):
        raise FileNotFoundError(f"there is no forest at {model_path}")
    return forest_audit.compute_score_drift(
        windows, forest.load_forest(spark, model_path)
    )


def stream_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest day as a stream with a saved forest trained on earlier days, so that scores are comparable."""
    scratch_dir = new_scratch_path(spark, "saved-forest")
    is_history = col("landed_at") < inputs.get_latest_day_start(spark, data_dir)
    training_windows = summarize_windows(
        inputs.load_valid_readings(spark, data_dir).filter(is_history)
    )
    forest_audit.train_and_save(
        training_windows.select(*WINDOW_KEY, *FEATURES), f"{scratch_dir}/model"
    )

    model = forest.load_forest(spark, f"{scratch_dir}/model")
    streaming_windows = summarize_windows(
        valid_readings(
            stream_table(spark, data_dir, "vital_readings").filter(~is_history)
        )
    )
    scored = forest.with_anomaly_flags(
        forest.with_anomaly_scores(streaming_windows, model), model
    )
    score_threshold = lit(model and model.score_cut).cast("double").alias("score_cut")
    table = LiveWindows(
        scored.select(
            *WINDOW_KEY, "reading_count", *_DETECTION_COLUMNS, score_threshold
        ),
        scratch_dir,
    )
    await_all(table.start())
    return table.read()


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.load_sliding_windows(spark, data_dir).select(*WINDOW_KEY, *FEATURES)


def _detect_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = inputs.load_hourly_versions(spark, data_dir).select(
        "batch_hour", *WINDOW_KEY, *FEATURES, "reading_count"
    )
    return forest.detect_anomalies_by_group(versions, ["batch_hour"])
