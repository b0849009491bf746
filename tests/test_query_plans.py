"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from wardlight.plans.catalog import QUERIES

# Maximum number of shuffles allowed in each query's final plan.
EXPECTED_SHUFFLES = {
    "clean_readings": 0,
    "scan_raw_files": 0,
    "window_sliding_summary": 1,
    "rule_labels_verbose": 1,
    "rule_profiles": 1,
    "rule_all_breaches": 1,
    "alerts_detailed": 1,
    "approx_vital_percentiles": 1,
    "rolling_smoothing": 2,
    "repeated_alerts": 3,
}


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def parse_plan_operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_core_queries_run_in_jvm_within_shuffle_limit(plan, name):
    operators = parse_plan_operators(plan(name))

    assert operators.count("Exchange") <= EXPECTED_SHUFFLES[name]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


def test_window_plan_prunes_scan_parses_once_and_aggregates_before_shuffle(plan):
    plan_text = plan("rule_labels_verbose")

    assert "PushedFilters: [IsNotNull(patient_id)]" in plan_text
    assert not re.search("device_id|anomaly_type|landed_at", plan_text)
    assert plan_text.count("try_cast(") == 1
    assert (
        parse_plan_operators(plan_text)[
            parse_plan_operators(plan_text).index("Exchange") - 1
        ]
        == "HashAggregate"
    )


@pytest.mark.parametrize(
    "name",
    [
        "rolling_smoothing",
        "time_in_range",
        "heart_rate_irregularity",
        "baseline_deviation",
        "alert_episodes",
    ],
)
def test_shuffle_keys_split_each_series_across_partitions(plan, name):
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan(name))

    assert shuffle_keys
    for keys in shuffle_keys:
        assert set(re.findall(r"(\w+)#", keys)) - {
            "patient_id",
            "age_group",
            "device_id",
            "vital",
            "rule_name",
        }
