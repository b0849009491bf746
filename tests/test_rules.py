"""Tests for threshold rules, their labels and the resulting alerts."""

import math

import pyarrow as pa
import pytest

from tests.build import make_timestamp, summaries, make_window_summary
from tests.compare import records, rows
from wardlight.functions.text import format_one_decimal
from wardlight.operators.rules import (
    Rule,
    build_diastolic_rule,
    evaluate_rules,
    build_monitor_rules,
    rule_label,
)
from wardlight.settings import Limits, AlertStyle

# Each case is (overrides for a healthy window summary, expected detailed label, expected brief label).
CASES = [
    ({}, None, None),
    (
        {
            "avg_hr": 120.0,
            "avg_glucose": 180.0,
            "avg_bp_systolic": 140.0,
            "avg_spo2": 92.0,
        },
        None,
        None,
    ),
    ({"avg_hr": 50.0, "avg_glucose": 70.0}, None, None),
    ({"avg_hr": 120.04}, "Tachycardia (HR=120.0 bpm)", "Tachycardia (HR=120.0)"),
    ({"avg_hr": math.inf}, "Tachycardia (HR=inf bpm)", "Tachycardia (HR=inf)"),
    ({"avg_hr": 49.9}, "Bradycardia (HR=49.9 bpm)", "Bradycardia (HR=49.9)"),
    ({"avg_hr": 0.0}, "Bradycardia (HR=0 bpm)", "Bradycardia (HR=0)"),
    ({"avg_hr": -0.01}, "Bradycardia (HR=-0.0 bpm)", "Bradycardia (HR=-0.0)"),
    ({"avg_hr": None}, None, "Bradycardia (HR=0)"),
    ({"avg_hr": math.nan}, None, "Bradycardia (HR=0)"),
    (
        {"avg_hr": 130.0, "avg_glucose": 400.0, "avg_spo2": 80.0},
        "Tachycardia (HR=130.0 bpm)",
        "Tachycardia (HR=130.0)",
    ),
    (
        {"avg_glucose": 1234.56},
        "Hyperglycemia (Glucose=1234.6 mg/dL)",
        "Hyperglycemia (Glucose=1234.6)",
    ),
    (
        {"avg_glucose": 69.9},
        "Hypoglycemia (Glucose=69.9 mg/dL)",
        "Hypoglycemia (Glucose=69.9)",
    ),
    (
        {"avg_glucose": None, "avg_spo2": 91.9},
        "Hypoxia (SpO2=91.9%)",
        "Hypoglycemia (Glucose=0)",
    ),
    (
        {"avg_bp_systolic": 150.0},
        "Hypertensive Crisis (BP=150.0/80.0 mmHg)",
        "Hypertensive Crisis (BP=150.0)",
    ),
    (
        {"avg_bp_systolic": 150.0, "avg_bp_diastolic": None},
        "Hypertensive Crisis (BP=150.0/nan mmHg)",
        "Hypertensive Crisis (BP=150.0)",
    ),
    ({"avg_bp_diastolic": 130.0, "max_hr": 220.0}, None, None),
    ({"avg_spo2": 91.9}, "Hypoxia (SpO2=91.9%)", "Hypoxia (SpO2=91.9%)"),
    ({"avg_spo2": 0.0}, None, None),
    ({"avg_spo2": None}, None, None),
]


def test_label_comes_from_first_strictly_breached_threshold(spark):
    windows_df = summaries(
        spark,
        [
            make_window_summary(make_timestamp(minutes=n), **overrides)
            for n, (overrides, *_) in enumerate(CASES)
        ],
    )

    labels_df = windows_df.select(
        "window_start",
        *(rule_label(style=style).alias(style.value) for style in AlertStyle),
    )

    assert [row[1:] for row in rows(labels_df)] == [case[1:] for case in CASES]


def test_numbers_are_rounded_from_their_exact_binary_value(spark):
    values = [hundredths / 100 for hundredths in range(1, 100_001)]

    formatted_df = spark.createDataFrame(pa.table({"value": values})).selectExpr(
        "value", format_one_decimal("value")
    )

    assert dict(formatted_df.collect()) == {value: f"{value:.1f}" for value in values}


def test_limits_and_rules_can_be_overridden(spark):
    rules = (
        Rule("Sensor's off", "avg_spo2", 1, is_upper=False),
        *build_monitor_rules(Limits(heart_rate_max=100)),
        build_diastolic_rule(),
    )
    windows = [
        make_window_summary(avg_spo2=0.0),
        make_window_summary(avg_hr=101.0),
        make_window_summary(avg_bp_diastolic=95.0),
        make_window_summary(),
    ]

    assert rows(evaluate_rules(summaries(spark, windows), rules), "rule_anomaly") == [
        ("High Diastolic (95.0)",),
        ("Sensor's off (0)",),
        ("Tachycardia (HR=101.0 bpm)",),
    ]
