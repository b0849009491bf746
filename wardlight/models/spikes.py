"""Classify single-reading spikes in heart rate, glucose and blood pressure with a decision tree."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    when,
)

from wardlight.functions.values import is_finite
from wardlight.models.evaluation import save_metrics
from wardlight.schema import AGE_GROUPS, VITALS
from wardlight.workspace import caching, materialize, get_shuffle_partitions

NO_SPIKE = "none"

_FEATURE_COLUMNS = (*VITALS, *(f"has_{vital}" for vital in VITALS), *AGE_GROUPS)


def _prepare_labelled_features(
    readings: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Select the label and features. MLlib requires finite values, so other vitals are set to 0 and flagged."""
    return readings.select(
        *passthrough_cols,
        coalesce("anomaly_type", lit(NO_SPIKE)).alias("actual_label"),
        *(
            when(is_finite(vital), col(vital)).otherwise(0.0).alias(vital)
            for vital in VITALS
        ),
        *(is_finite(vital).cast("double").alias(f"has_{vital}") for vital in VITALS),
        *(
            col("age_group").eqNullSafe(group).cast("double").alias(group)
            for group in AGE_GROUPS
        ),
    )


def _build_feature_vector() -> Column:
    return array_to_vector(array(*_FEATURE_COLUMNS))


def fit_spike_model(
    readings: DataFrame, max_depth: int = 8, max_bins: int = 256, seed: int = 42
) -> PipelineModel | None:
    """Fit an ``anomaly_type`` classifier on the raw vitals and age group, or return ``None`` for empty input.

    Duplicate examples are collapsed into one row weighted by their count. MLlib's split candidates depend on the
    partitioning, so rows are repartitioned and sorted by value for reproducibility under the same session settings.
    """
    examples = _prepare_labelled_features(readings)
    weighted_df = examples.groupBy(*examples.columns).count()
    partitioned_df = weighted_df.repartition(
        get_shuffle_partitions(readings.sparkSession), *examples.columns
    )
    sorted_df = partitioned_df.sortWithinPartitions(*examples.columns)
    stages = [
        StringIndexer(
            inputCol="actual_label", outputCol="label", stringOrderType="alphabetAsc"
        ),
        DecisionTreeClassifier(
            weightCol="count", maxDepth=max_depth, maxBins=max_bins, seed=seed
        ),
    ]
    with caching() as cache:
        train_df = cache(sorted_df.withColumn("features", _build_feature_vector()))
        return Pipeline(stages=stages).fit(train_df) if train_df.count() else None


def predict_spikes(readings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each reading's ``actual_label``, ``predicted_label`` and prediction ``confidence``."""
    key_cols = ("patient_id", "device_id", "event_time")
    examples = _prepare_labelled_features(readings, *key_cols)
    label, confidence = lit(NO_SPIKE), lit(1.0)
    if model is not None:
        indexer, tree = model.stages
        examples = tree.transform(
            examples.withColumn("features", _build_feature_vector())
        )
        label = get(lit(list(indexer.labelsArray[0])), col("prediction").cast("int"))
        confidence = array_max(vector_to_array("probability"))
    return examples.select(
        *key_cols,
        "actual_label",
        label.alias("predicted_label"),
        confidence.alias("confidence"),
    )


def compute_label_metrics(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 score for each label."""
    return (
        predictions.groupBy("actual_label", "predicted_label")
        .count()
        .withColumn(
            "label", explode(array_distinct(array("actual_label", "predicted_label")))
        )
        .groupBy("label")
        .agg(
            expr("sum(if(actual_label = predicted_label, count, 0)) AS correct"),
            expr("sum(if(label = actual_label, count, 0)) AS actual"),
            expr("sum(if(label = predicted_label, count, 0)) AS predicted"),
        )
        .selectExpr(
            "label",
            "try_divide(correct, predicted) AS precision",
            "try_divide(correct, actual) AS recall",
            "2 * correct / (actual + predicted) AS f1",
        )
    )


def classify_spikes(
    train_df: DataFrame, test_df: DataFrame, output_dir: str
) -> DataFrame:
    """Fit on ``train_df``, save to ``output_dir``, then score ``test_df`` with the reloaded model and save metrics."""
    model = fit_spike_model(train_df)
    if model is not None:
        model.save(f"{output_dir}/model")
        model = PipelineModel.load(f"{output_dir}/model")
    predictions = materialize(predict_spikes(test_df, model))
    save_metrics(compute_label_metrics(predictions), output_dir)
    return predictions
