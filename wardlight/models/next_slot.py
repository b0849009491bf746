"""Predict a patient's rule breach risk and mean glucose for the next five minutes.

An example is a five-minute slot that is immediately followed by another. Its features come from the current
and previous slots, and its label from the next. The train/test split is time-based: the test set holds the
slots from the cutoff onwards, and the training set only those whose label was fully observed by then.
"""

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, count, count_if, expr, lag, lead, lit, when

from wardlight.functions.times import (
    DAY,
    floor_time,
    micros,
    micros_between,
    shift_time,
)
from wardlight.models.evaluation import save_metrics, round_prediction
from wardlight.operators.rules import RULES, Rule, breaches_any_rule
from wardlight.operators.series import with_bounded_window_columns
from wardlight.schema import AGE_GROUPS, MEAN_COLUMNS
from wardlight.settings import SLOT_DURATION
from wardlight.workspace import materialize

_SLOT_KEY = ("patient_id", "slot_start")

# Readings in the last third of a slot are the best indicator of a vital's trend.
_IS_RECENT = f"pmod(unix_micros(event_time), {micros(SLOT_DURATION)}) >= {micros(SLOT_DURATION) * 2 // 3}"


def _aggregate_by_slot(readings: DataFrame, aggregates: Sequence[str]) -> DataFrame:
    slots = readings.groupBy(
        "patient_id", floor_time("event_time", SLOT_DURATION).alias("slot_start")
    )
    return slots.agg(*map(expr, aggregates))


def _with_adjacent_slots(slots: DataFrame, column: str) -> DataFrame:
    """Add the lag and lead of ``column`` as ``previous`` and ``next``; null if the adjacent slot is missing."""

    def build_lag_lead_columns(window_spec: WindowSpec) -> dict[str, Column]:
        has_previous = micros_between(
            lag("slot_start").over(window_spec), "slot_start"
        ) == micros(SLOT_DURATION)
        has_next = micros_between(
            "slot_start", lead("slot_start").over(window_spec)
        ) == micros(SLOT_DURATION)
        return {
            "previous": when(has_previous, lag(column).over(window_spec)),
            "next": when(has_next, lead(column).over(window_spec)),
        }

    return with_bounded_window_columns(
        slots,
        ["patient_id"],
        "slot_start",
        build_lag_lead_columns,
        block=DAY,
        behind=SLOT_DURATION,
        ahead=SLOT_DURATION,
    )


def _build_feature_array(features: Sequence[str]) -> Column:
    """Build the ``inputs`` array from SQL expressions, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({feature}), 0D)" for feature in features)
    return expr(f"array({values}) AS inputs")


def _split_train_test(
    examples: DataFrame, cutoff: Column
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples).withColumn("features", array_to_vector("inputs"))
    return examples.filter(
        shift_time("slot_start", 2 * SLOT_DURATION) <= cutoff
    ), examples.filter(col("slot_start") >= cutoff)


def build_breach_examples(
    readings: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return slots with no rule breach, with their model ``inputs`` and the ``breached_next`` label."""
    slots = _aggregate_by_slot(
        readings,
        [
            *(
                f"avg({vital}) AS {mean_col}"
                for vital, mean_col in MEAN_COLUMNS.items()
            ),
            *(
                f"nanvl(avg(if({_IS_RECENT}, {vital}, NULL)), NULL) AS recent_{mean_col}"
                for vital, mean_col in MEAN_COLUMNS.items()
            ),
            *(f"avg(int(age_group <=> '{group}')) AS {group}" for group in AGE_GROUPS),
            "count(coalesce(heart_rate, glucose, bp_systolic)) AS measured",
        ],
    ).withColumn("is_breached", breaches_any_rule(rules))
    # The smaller the sample, the more easily a single spike pushes the mean past a threshold.
    features = [
        "previous",
        "previous IS NULL",
        "1 / (1 + measured)",
        "ln(1 + measured)",
        *AGE_GROUPS,
    ]
    for rule in rules:
        features.append(f"{rule.value()} IS NULL")
        for value in (rule.value(), f"coalesce(recent_{rule.measure}, {rule.value()})"):
            margin = f"abs({value} - {rule.limit}) / {max(abs(rule.limit), 1)}"
            features += [f"exp(-{decay_rate} * {margin})" for decay_rate in (5, 15, 50)]
    return (
        _with_adjacent_slots(slots, "is_breached")
        .filter("NOT is_breached AND next IS NOT NULL")
        .select(
            *_SLOT_KEY,
            col("next").alias("breached_next"),
            _build_feature_array(features),
        )
    )


def predict_breaches(
    readings: DataFrame, cutoff: Column, output_dir: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Predict the ``risk`` of a breach after each test slot, using a logistic model saved in ``output_dir``.

    Falls back to the smoothed base rate if the training set does not contain both classes.
    """
    train_df, test_df = _split_train_test(
        build_breach_examples(readings, rules), cutoff
    )
    label = col("breached_next").cast("double")
    example_count, breach_count = train_df.agg(
        count("*"), count_if("breached_next")
    ).first()
    risk = lit((breach_count + 1) / (example_count + 2))
    if 0 < breach_count < example_count:
        # Iteratively reweighted least squares needs about a tenth as many passes over the data as L-BFGS.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-2, tol=1e-4
        )
        estimator.fit(train_df.withColumn("label", label)).save(f"{output_dir}/model")
        test_df = GeneralizedLinearRegressionModel.load(
            f"{output_dir}/model"
        ).transform(test_df)
        risk = round_prediction(col("prediction"))
    predictions = test_df.select(*_SLOT_KEY, "breached_next", risk.alias("risk"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
        predictions.withColumn("label", label)
    )
    save_metrics(
        predictions.agg(count("*").alias("examples"), lit(auc).alias("area_under_roc")),
        output_dir,
    )
    return predictions


def build_glucose_examples(readings: DataFrame) -> DataFrame:
    """Return slots that have a glucose mean, with their model ``inputs`` and the next slot's mean."""
    slots = _aggregate_by_slot(
        readings.filter(col("glucose").isNotNull()),
        [
            "avg(glucose) AS avg_glucose",
            "min(glucose) AS lowest",
            "max(glucose) AS highest",
            f"min(glucose) FILTER (WHERE {_IS_RECENT}) AS recent",
        ],
    )
    # Spikes are always upward, so a slot's minimum values estimate the baseline level.
    features = [
        "avg_glucose",
        "lowest - avg_glucose",
        "least(highest - lowest, 30)",
        "if(recent - lowest < 100, recent - lowest, 0)",
        "if(abs(previous - lowest) < 50, previous - lowest, 0)",
        "if(lowest - previous > 150, previous - lowest, 0)",
        "greatest(lowest - 180, 0)",
        "if(lowest > 300 AND lowest = highest AND previous IS NULL, lowest - 180, 0)",
    ]
    return (
        _with_adjacent_slots(slots, "avg_glucose")
        .filter("next IS NOT NULL")
        .select(
            *_SLOT_KEY,
            "avg_glucose",
            col("next").alias("next_glucose"),
            _build_feature_array(features),
        )
    )


def forecast_glucose(readings: DataFrame, cutoff: Column, output_dir: str) -> DataFrame:
    """Return ``predicted_glucose`` for each test slot, using a linear model of the delta saved in ``output_dir``.

    Falls back to the current mean if the training set is empty. This naive forecast is also the reported baseline.
    """
    train_df, test_df = _split_train_test(build_glucose_examples(readings), cutoff)
    forecast = col("avg_glucose")
    if not train_df.isEmpty():
        labelled_df = train_df.withColumn(
            "label", col("next_glucose") - col("avg_glucose")
        )
        LinearRegression(solver="normal", regParam=0.01).fit(labelled_df).save(
            f"{output_dir}/model"
        )
        test_df = LinearRegressionModel.load(f"{output_dir}/model").transform(test_df)
        forecast = round_prediction(forecast + col("prediction"))
    predictions = test_df.select(
        *_SLOT_KEY, "avg_glucose", "next_glucose", forecast.alias("predicted_glucose")
    )
    metrics = predictions.selectExpr(
        "count(*) AS examples",
        "sqrt(avg(pow(predicted_glucose - next_glucose, 2))) AS model_rmse",
        "sqrt(avg(pow(avg_glucose - next_glucose, 2))) AS repeat_rmse",
    )
    save_metrics(metrics, output_dir)
    return predictions
