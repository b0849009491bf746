"""Isolation Forest tests against the algorithm's definition and a node-by-node reference implementation."""

import math
import tracemalloc
from dataclasses import replace
from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from tests.build import (
    make_timestamp,
    make_reading,
    summaries,
    make_arrow_table,
    make_window_summary,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    group_records,
    read_input_records,
    get_latest_output_dir,
    records,
    rows,
    run_sql,
)
from tests.plain import is_within_rank_tolerance, isolation_scores, mean_path_length
from wardlight.models import forest, forest_audit, lottery
from wardlight.plans import forest as plans
from wardlight.schema import FEATURES, VITALS, WINDOW_KEY
from wardlight.settings import ForestSettings

PREDICTION_COLUMNS = (*WINDOW_KEY, "is_scored", "anomaly_score", "is_ml_anomaly")


def make_random_windows(count: int, patient_id: str = "a", seed: int = 0) -> list[dict]:
    means = np.random.default_rng(seed).normal(
        [80, 110, 120, 78, 97], [5, 8, 4, 3, 0.7], (count, 5)
    )
    return [
        make_window_summary(
            make_timestamp(minutes=n),
            patient_id,
            **dict(zip(FEATURES, row, strict=True)),
        )
        for n, row in enumerate(means)
    ]


def point(row: dict) -> tuple | None:
    means = tuple(row[name] for name in FEATURES)
    return (
        means
        if all(mean is not None and math.isfinite(mean) for mean in means)
        else None
    )


def join_expected_windows(result_df, windows, join_keys=WINDOW_KEY) -> list[dict]:
    """Join each result row to its expected window, asserting a one-to-one match."""
    actual = records(result_df)
    expected = group_records(windows, *join_keys)
    assert rows(actual, *join_keys) == rows(windows, *join_keys)
    return [
        expected[key][0] | row
        for key, (row,) in group_records(actual, *join_keys).items()
    ]


def assert_outliers_flagged(predictions: list[dict]) -> None:
    """Assert that complete windows are scored if there are at least five, and flagged if below the 5th percentile."""
    complete_windows = [row for row in predictions if point(row)]
    threshold = (
        np.quantile([row["anomaly_score"] for row in complete_windows], 0.05)
        if len(complete_windows) >= 5
        else None
    )
    for row in predictions:
        if point(row) and threshold:
            assert row["is_scored"] and -1 <= row["anomaly_score"] < 0
            assert row["is_ml_anomaly"] == (row["anomaly_score"] < threshold)
        else:
            assert (row["is_scored"], row["anomaly_score"], row["is_ml_anomaly"]) == (
                False,
                0.0,
                False,
            )
    assert len({(point(row), row["anomaly_score"]) for row in complete_windows}) == len(
        set(map(point, complete_windows))
    )


@pytest.fixture(scope="module")
def detected(spark, data_dir) -> list[dict]:
    return join_expected_windows(
        plans.forest_scores(spark, data_dir),
        records(run_sql(data_dir, "judged_windows")),
    )


def test_score_ranks_correlate_with_reference_forest(detected):
    scored = [row for row in detected if row["is_scored"]]
    actual_scores = pd.Series([row["anomaly_score"] for row in scored])
    reference_scores = pd.Series(isolation_scores([point(row) for row in scored]))

    assert_outliers_flagged(detected)
    assert actual_scores.rank().corr(reference_scores.rank()) > 0.9
    assert actual_scores.mean() == pytest.approx(reference_scores.mean(), abs=0.02)


def test_scores_match_mean_path_length_in_saved_trees(spark, tmp_path):
    windows_df = summaries(spark, make_random_windows(400))
    model_path = str(tmp_path / "model")
    model, scored_df = forest.fit_and_score(windows_df)
    model.save(spark, model_path)
    nodes = {node["position"]: node for node in records(spark.read.parquet(model_path))}
    roots = [node for node in nodes.values() if node["depth"] == 0]

    def compute_path_length(node: dict, row: dict) -> float:
        while node["feature"]:
            node = nodes[2 * node["position"] + (row[node["feature"]] > node["split"])]
        return node["depth"] + mean_path_length(node["size"])

    for tree in group_records(nodes.values(), "tree_id").values():
        leaves = [node for node in tree if not node["feature"]]
        assert sum(leaf["size"] for leaf in leaves) == 256
        assert all(leaf["size"] == 1 or leaf["depth"] == 8 for leaf in leaves)
    for row in records(scored_df):
        mean_length = fmean(compute_path_length(root, row) for root in roots)
        assert row["anomaly_score"] == pytest.approx(
            -(2 ** (-mean_length / mean_path_length(256))), abs=1e-9
        )
    loaded_model = forest.load_forest(spark, model_path)
    assert (loaded_model.score_cut, loaded_model.training_windows) == (
        model.score_cut,
        400,
    )
    assert rows(forest.with_anomaly_scores(windows_df, loaded_model)) == rows(scored_df)


def test_extreme_outliers_score_lowest_regardless_of_order_and_partitioning(spark):
    outliers = [
        make_window_summary(
            make_timestamp(minutes=n),
            "outlier",
            **dict.fromkeys(FEATURES, 300.0 + 50 * n),
        )
        for n in range(3)
    ]
    incomplete_windows = [
        make_window_summary(make_timestamp(minutes=n), "gap", avg_spo2=value)
        for n, value in enumerate([None, math.nan, math.inf])
    ]
    windows = [*make_random_windows(200), *outliers, *incomplete_windows]

    result = records(forest.detect_anomalies(summaries(spark, windows)))

    assert_outliers_flagged(result)
    assert {
        row["patient_id"]
        for row in sorted(result, key=lambda row: row["anomaly_score"])[:3]
    } == {"outlier"}
    assert sum(row["is_ml_anomaly"] for row in result) == math.ceil(0.05 * 202)
    assert rows(
        forest.detect_anomalies(summaries(spark, windows[::-1]).repartition(7)),
        *PREDICTION_COLUMNS,
    ) == rows(result, *PREDICTION_COLUMNS)


def test_too_few_or_identical_windows_are_not_flagged(spark):
    too_few = [
        *make_random_windows(4, "too few"),
        make_window_summary(make_timestamp(day=1), "too few", avg_hr=None),
    ]
    # Mathematically equal means can differ in the last bit, depending on floating-point summation order.
    identical = [
        make_window_summary(
            make_timestamp(minutes=n),
            "identical",
            avg_hr=[80.1, math.nextafter(80.1, 0)][n % 2],
        )
        for n in range(50)
    ]
    expected = {("too few", 0.0, False), ("identical", -0.5, False)}
    columns = ("patient_id", "anomaly_score", "is_ml_anomaly")

    standalone = [
        row
        for group in (too_few, identical)
        for row in rows(forest.detect_anomalies(summaries(spark, group)), *columns)
    ]
    grouped = rows(
        forest.detect_anomalies_by_group(
            summaries(spark, too_few + identical), ["patient_id"]
        ),
        *columns,
    )

    assert set(standalone) == set(grouped) == expected


def test_standalone_grouped_and_sharded_predictions_match(spark, monkeypatch):
    settings = ForestSettings(trees=10, sample_size=8)
    hot_key_windows = make_random_windows(900, "hot")
    windows_df = summaries(
        spark,
        [
            *hot_key_windows,
            *make_random_windows(5, "five", 1),
            *make_random_windows(40, "forty", 2),
        ],
    )

    unsharded = records(
        forest.detect_anomalies_by_group(windows_df, ["patient_id"], settings)
    )
    sharded_df = forest.detect_anomalies_by_group(
        windows_df, ["patient_id"], settings, shard_size=100
    )
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 100)
    standalone_df = forest.detect_anomalies(summaries(spark, hot_key_windows), settings)

    assert rows(sharded_df, *PREDICTION_COLUMNS) == rows(unsharded, *PREDICTION_COLUMNS)
    assert rows(standalone_df, *PREDICTION_COLUMNS) == rows(
        group_records(unsharded, "patient_id")["hot"], *PREDICTION_COLUMNS
    )
    for group in group_records(unsharded, "patient_id").values():
        assert_outliers_flagged(group)


def test_sampling_memory_does_not_scale_with_tree_count():
    draws = np.arange(100_000)

    tracemalloc.start()
    try:
        samples = lottery.select_sample_indices(draws, np.arange(100), 256)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert samples.shape == (100, 256)
    assert peak_bytes < 10 * draws.nbytes


def test_trees_sample_from_all_windows_and_prefilter_keeps_sampled_rows(spark):
    draws_df = spark.range(60_000).select(xxhash64("id").alias("draw"))
    tree_draws_df = draws_df.withColumn("tree_id", explode(lit(list(range(100)))))
    candidates = tree_draws_df.where(
        lottery.is_sample_candidate(col("tree_id"), 60_000, 256)
    ).toPandas()
    all_draws = draws_df.toPandas().draw.to_numpy()

    samples = all_draws[lottery.select_sample_indices(all_draws, np.arange(100), 256)]

    assert len(candidates) < 2 * samples.size
    assert all(
        set(sample) <= set(candidates.draw[candidates.tree_id == n])
        for n, sample in enumerate(samples)
    )
    assert len(np.unique(samples)) == pytest.approx(
        60_000 * (1 - (1 - 256 / 60_000) ** 100), rel=0.02
    )


def test_fit_model_returns_one_summary_per_tree(spark, data_dir, detected):
    scored = [row for row in detected if row["is_scored"]]

    trees = records(plans.forest_fit_model(spark, data_dir))

    assert sorted(tree["tree_id"] for tree in trees) == list(range(100))
    assert {tree["root_feature"] for tree in trees} == set(FEATURES)
    for tree in trees:
        assert (tree["training_windows"], tree["sample_size"], tree["max_depth"]) == (
            len(scored),
            256,
            8,
        )
        assert tree["node_count"] == 2 * tree["leaf_count"] - 1
        values = [row[tree["root_feature"]] for row in scored]
        assert min(values) <= tree["root_split"] < max(values)


def test_outliers_are_flagged_per_patient(spark, data_dir):
    result = join_expected_windows(
        plans.forest_per_patient(spark, data_dir),
        records(run_sql(data_dir, "window_tumbling_summary")),
    )

    for patient_windows in group_records(result, "patient_id").values():
        assert_outliers_flagged(patient_windows)


def test_approx_thresholds_are_within_rank_tolerance_with_exact_counts(
    spark, data_dir, detected
):
    scores = [row["anomaly_score"] for row in detected if row["is_scored"]]

    thresholds = rows(plans.forest_approx_cut(spark, data_dir))

    assert [percentage for percentage, *_ in thresholds] == [1, 2, 5, 10]
    for percentage, scored_count, threshold, flagged_count in thresholds:
        assert is_within_rank_tolerance(threshold, scores, percentage / 100)
        assert (scored_count, flagged_count) == (
            len(scores),
            sum(score < threshold for score in scores),
        )


def test_detector_agreement_aggregates_scores_by_rule_and_spike(
    spark, data_dir, detected
):
    labelled_readings = [
        row
        for row in records(run_sql(data_dir, "windowed_readings"))
        if row["anomaly_type"] is not None
    ]
    spikes_by_window = group_records(labelled_readings, *WINDOW_KEY)
    windows = [
        row | {"has_spike": key in spikes_by_window}
        for key, (row,) in group_records(detected, *WINDOW_KEY).items()
    ]
    expected = []
    for (rule, has_spike), group in group_records(
        windows, "rule_name", "has_spike"
    ).items():
        scores = [row["anomaly_score"] for row in group if row["is_scored"]]
        counts = len(group), len(scores), sum(row["is_ml_anomaly"] for row in group)
        expected.append(
            (rule or "none", has_spike, *counts, fmean(scores) if scores else None)
        )

    assert_same_rows(rows(plans.detector_agreement(spark, data_dir)), expected)


def test_every_ml_only_anomaly_has_a_reason(spark, data_dir, detected):
    ml_only_anomalies = [
        row for row in detected if row["is_ml_anomaly"] and not row["rule_name"]
    ]

    reasons = join_expected_windows(
        plans.forest_alert_reasons(spark, data_dir), ml_only_anomalies
    )

    assert reasons
    for row in reasons:
        assert row["main_vital"] in VITALS and 0 <= row["main_share"] <= 1
        assert row["reasons"].startswith(f"{row['main_vital']} {row['direction']} at ")


def test_anomaly_is_attributed_to_perturbed_vital(spark):
    baseline = {"avg_glucose": 110.0, "avg_bp_diastolic": 78.0, "avg_spo2": 97.0}
    perturbed_windows = [
        make_window_summary(
            patient_id="diastolic", **baseline | {"avg_bp_diastolic": 118.0}
        ),
        make_window_summary(patient_id="pulse", **baseline | {"avg_hr": 51.0}),
    ]
    model, scored_df = forest.fit_and_score(
        summaries(spark, [*make_random_windows(200), *perturbed_windows])
    )

    reasons_df = forest_audit.explain_anomalies(
        scored_df, replace(model, score_cut=-0.5)
    ).where(col("patient_id") != "a")

    assert rows(
        reasons_df, "patient_id", "main_vital", "direction", "measured_value"
    ) == [
        ("diastolic", "bp_diastolic", "high", 118.0),
        ("pulse", "heart_rate", "low", 51.0),
    ]


def test_score_drift_identifies_days_after_distribution_shift(spark, tmp_path):
    rng = np.random.default_rng(3)
    readings = [
        make_reading(
            f"patient {n}",
            make_timestamp(day=day),
            heart_rate=rng.normal(rate, 4),
            glucose=rng.normal(100, 9),
        )
        for day, rate in enumerate([75, 75, 75, 95, 105])
        for n in range(150)
    ]
    input_dir = write_tables(
        tmp_path,
        vital_readings=[
            *readings,
            make_reading("incomplete", make_timestamp(day=-5), spo2=None),
        ],
    )
    windows = list(filter(point, records(run_sql(input_dir, "window_sliding_summary"))))
    model, baseline_df = forest.fit_and_score(
        summaries(
            spark,
            [
                row
                for row in windows
                if row["window_start"] < make_timestamp("00:00", 2)
            ],
        )
    )
    scored = records(forest.with_anomaly_scores(summaries(spark, windows), model))

    def compute_score_cdf(scored_windows: list[dict]) -> np.ndarray:
        return np.histogram(
            [row["anomaly_score"] for row in scored_windows], 200, (-1, 0)
        )[0].cumsum() / len(scored_windows)

    expected = []
    for day, group in group_records(
        (row | {"day": row["window_start"].date()} for row in scored), "day"
    ).items():
        scores = np.array([row["anomaly_score"] for row in group])
        drift = np.abs(
            compute_score_cdf(group) - compute_score_cdf(records(baseline_df))
        ).max()
        expected.append(
            (day, len(group), scores.mean(), np.mean(scores < model.score_cut), drift)
        )

    result = rows(plans.forest_score_drift(spark, input_dir))

    assert_same_rows(result, expected)
    assert [row[-1] > 0.3 for row in result] == [False, False, False, True, True]
    later_days_dir = write_tables(tmp_path, vital_readings=readings[300:])
    assert_same_rows(
        rows(
            plans.forest_score_drift(
                spark, later_days_dir, get_latest_output_dir(spark, "forest")
            )
        ),
        result[2:],
    )
    with pytest.raises(FileNotFoundError):
        plans.forest_score_drift(spark, later_days_dir, f"{tmp_path}/nowhere")


def test_stream_is_scored_with_model_trained_on_previous_days(spark, data_dir):
    readings_by_day = group_records(
        (
            row | {"day": row["landed_at"].date()}
            for row in read_input_records(data_dir, "vital_readings")
        ),
        "day",
    )
    latest_day_readings = readings_by_day.pop(max(readings_by_day))
    training_windows, live_windows = (
        records(
            run_sql(
                data_dir,
                "window_sliding_summary",
                vital_readings=make_arrow_table("vital_readings", readings),
            )
        )
        for readings in (
            [row for day_readings in readings_by_day.values() for row in day_readings],
            latest_day_readings,
        )
    )
    model, _ = forest.fit_and_score(summaries(spark, training_windows))
    expected_df = forest.with_anomaly_flags(
        forest.with_anomaly_scores(summaries(spark, live_windows), model), model
    )

    result_df = plans.stream_saved_forest(spark, data_dir)

    assert_same_rows(
        rows(result_df),
        rows(
            expected_df.withColumn("score_cut", lit(model.score_cut)),
            *result_df.columns,
        ),
    )


@pytest.mark.parametrize(
    "settings",
    [{"trees": 0}, {"sample_size": 1}, {"contamination": 0}, {"sample_size": 10**6}],
)
def test_rejects_invalid_or_oversized_forest_settings(settings):
    with pytest.raises(ValueError):
        ForestSettings(**settings)
