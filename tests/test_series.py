"""Tests that operators which split hot keys across partitions match a single-pass computation per key."""

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tests.build import make_timestamp, summaries, make_window_summary
from tests.compare import assert_same_rows, rows
from wardlight.functions.times import DAY, HOUR, MINUTE, SECOND, micros
from wardlight.operators.keyed import (
    exact_quantile,
    first_per_key,
    null_safe_join,
    with_join_hint,
)
from wardlight.operators.series import (
    as_of_join,
    choose_block_duration,
    find_consecutive_runs,
    with_preceding_max,
    with_bounded_window_columns,
)
from wardlight.operators.triage import apply_alert_cooldown
from wardlight.workspace import session_settings

SCHEMA = pa.schema(
    {"key": pa.string(), "time": pa.timestamp("us", "UTC"), "value": pa.float64()}
)


def make_series(seed: int, step: timedelta, num_steps: int) -> list[tuple]:
    """Generate (key, time, value) rows for three keys: one with no gaps, one dense and one sparse."""
    rng = random.Random(seed)
    return [
        (key, make_timestamp("00:00") + n * step, float(rng.randrange(50)))
        for key, density in {"all": 1, None: 0.9, "few": 0.05}.items()
        for n in range(num_steps)
        if rng.random() < density
    ]


def make_series_df(spark, points: list[tuple]):
    return spark.createDataFrame(
        pa.table(list(zip(*points, strict=True)), schema=SCHEMA)
    )


@pytest.mark.parametrize(("tasks", "minutes"), [(8, 84), (500, 14.4), (10_000, 7)])
def test_window_frames_span_blocks_sized_by_shuffle_partitions(spark, tasks, minutes):
    points = make_series(1, MINUTE, 200)
    lookback = 7 * MINUTE
    lookahead = 3 * MINUTE
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        block_duration = choose_block_duration(spark, lookback)
    assert block_duration == minutes * MINUTE

    def build_window_columns(window_spec):
        return {
            "total": F.sum("value").over(
                window_spec.rangeBetween(-micros(lookback), micros(lookahead))
            )
        }

    result_df = with_bounded_window_columns(
        make_series_df(spark, points),
        ["key"],
        "time",
        build_window_columns,
        block=block_duration,
        behind=lookback,
        ahead=lookahead,
    )

    assert_same_rows(
        rows(result_df, "key", "time", "total"),
        [
            (
                key,
                time,
                sum(
                    v
                    for k, t, v in points
                    if k == key and time - lookback <= t <= time + lookahead
                ),
            )
            for key, time, _ in points
        ],
    )


def test_consecutive_runs_span_multiple_day_boundaries(spark):
    points, runs = make_series(2, HOUR, 24 * 9), []
    for key, time, value in points:
        if runs and runs[-1][0] == key and runs[-1][2] == time - HOUR:
            runs[-1][2:] = time, runs[-1][3] + 1, max(runs[-1][4], value)
        else:
            runs.append([key, time, time, 1, value])

    assert_same_rows(
        rows(
            find_consecutive_runs(
                make_series_df(spark, points), ["key"], "time", HOUR, ["value"]
            )
        ),
        runs,
    )


def test_preceding_max_carries_forward_across_empty_days(spark):
    points = [point for point in make_series(3, HOUR, 24 * 30) if point[0] == "few"]

    result_df = with_preceding_max(
        make_series_df(spark, points), "time", "value", "before"
    )

    expected = [
        (time, max((v for _, t, v in points if t < time), default=None))
        for _, time, _ in points
    ]
    assert_same_rows(rows(result_df, "time", "before"), expected)


def test_as_of_join_matches_latest_version_at_or_before_row_time(spark):
    events = make_series(4, HOUR, 24 * 12)
    versions = make_series(5, 37 * HOUR, 7)[1:]

    result_df = as_of_join(
        make_series_df(spark, events).drop("value"),
        make_series_df(spark, versions),
        ["key"],
        "time",
        "value",
    )

    assert_same_rows(
        rows(result_df),
        [
            (
                key,
                time,
                [None, *(v for k, t, v in versions if k == key and t <= time)][-1],
            )
            for key, time, _ in events
        ],
    )


@pytest.mark.parametrize(
    ("fraction", "bucket_width"), [(0.0, 1), (0.05, 0.1), (0.5, 7), (1.0, 1000)]
)
def test_histogram_quantiles_are_exact(spark, fraction, bucket_width):
    points = [
        *make_series(6, SECOND, 150),
        ("one", make_timestamp(), -3.0),
        ("two", make_timestamp(), -3.0),
        ("two", make_timestamp(), 1e6),
    ]

    counts_df = make_series_df(spark, points).withColumn("count", lit(1))
    result_df = exact_quantile(
        counts_df, ["key"], fraction, bucket_width, rows_per_task=20
    )

    values_by_key = {key: [v for k, _, v in points if k == key] for key, _, _ in points}
    assert_same_rows(
        rows(result_df),
        [(key, np.quantile(values, fraction)) for key, values in values_by_key.items()],
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_threshold(
    spark, capsys, limit, strategy
):
    points = make_series(7, MINUTE, 100)
    max_values_df = first_per_key(
        make_series_df(spark, points), ["key"], [desc("value")]
    ).selectExpr("key", "value AS top")

    joined_df = null_safe_join(
        make_series_df(spark, points), with_join_hint(max_values_df, limit), ["key"]
    )

    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_same_rows(
        rows(joined_df),
        [(*point, max(v for k, _, v in points if k == point[0])) for point in points],
    )


@pytest.mark.parametrize("cooldown", [MINUTE, 17 * MINUTE, 7 * HOUR])
def test_alert_cooldown_spans_day_boundaries(spark, cooldown):
    findings = [
        (str(key), time)
        for key, time, _ in make_series(8, MINUTE, 3 * DAY // MINUTE + 30)
    ]
    expected = []
    for patient_id, time in findings:
        if (
            expected
            and expected[-1][0] == patient_id
            and time < expected[-1][1] + cooldown
        ):
            expected[-1][2] += 1
        else:
            expected.append([patient_id, time, 1])

    alerts_df = apply_alert_cooldown(
        summaries(
            spark,
            [
                make_window_summary(time, patient, avg_hr=130.0)
                for patient, time in findings
            ],
        ),
        cooldown=cooldown,
    )

    assert_same_rows(
        rows(alerts_df, "patient_id", "window_start", "covered_windows"), expected
    )
