"""End-to-end monitor tests: stored output, published alerts and state after a failure."""

import os
from dataclasses import replace

import numpy as np
import pytest

from tests.build import make_timestamp, make_readings_df, make_reading, make_arrow_table
from tests.compare import (
    assert_same_rows,
    group_records,
    read_input_records,
    records,
    rows,
    run_sql,
)
from tests.plain import is_valid
from wardlight.functions.times import DAY
from wardlight.models import forest
from wardlight.plans import recovery
from wardlight.schema import WINDOW_KEY

# The last patient's ID makes the alert subject too long to publish.
SAMPLE_READINGS = [
    make_reading("calm", make_timestamp()),
    make_reading("racing", make_timestamp(), heart_rate=150.0),
    make_reading("x" * 99, make_timestamp(), glucose=300.0),
]


def add_expected_labels(data_dir, windows, *join_keys: str) -> list[dict]:
    """Return the window summaries with their detailed rule labels from the reference SQL."""
    labels_by_key = group_records(
        records(run_sql(data_dir, "detailed_findings", window_sliding_summary=windows)),
        *join_keys
    )
    return [
        window
        | {
            "rule_anomaly": (
                labels_by_key[key][0]["rule_anomaly"] if key in labels_by_key else ""
            )
        }
        for key, (window,) in group_records(records(windows), *join_keys).items()
    ]


def test_monitor_restart_matches_two_uninterrupted_batches(spark, data_dir):
    readings = read_input_records(data_dir, "vital_readings")
    latest_landed_at = max(row["landed_at"] for row in readings)
    two_day_readings = [
        row
        | {
            "landed_at": latest_landed_at
            - DAY * (row["landed_at"].date() < latest_landed_at.date())
        }
        for row in readings
    ]
    versions = run_sql(
        data_dir,
        "stream_window_updates",
        vital_readings=make_arrow_table("vital_readings", two_day_readings),
    )
    expected = [
        max(group, key=lambda version: version["landed_date"])
        | {
            "stored_versions": len(group),
            "rule_alerts": sum(bool(version["rule_anomaly"]) for version in group),
        }
        for group in group_records(
            add_expected_labels(data_dir, versions, "landed_date", *WINDOW_KEY),
            *WINDOW_KEY
        ).values()
    ]

    result_df = recovery.monitor_restart(spark, data_dir)

    assert_same_rows(rows(result_df), rows(expected, *result_df.columns))
