"""Tests for window summaries and late data dropped by the watermark, across window lengths and slides."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tests.build import make_timestamp, make_readings_df, make_reading
from tests.compare import assert_same_rows, group_records, rows
from tests.plain import parse_iso_timestamp
from wardlight.functions.times import MINUTE, SECOND
from wardlight.operators.lateness import LandingHistory
from wardlight.operators.readings import valid_readings
from wardlight.operators.windows import summarize_windows
from wardlight.settings import SLIDING, TUMBLING, Windowing

EPOCH = datetime(1970, 1, 1)
COLUMNS = (
    "patient_id",
    "window_start",
    "window_end",
    "avg_hr",
    "max_hr",
    "reading_count",
)
WINDOW_CONFIGS = [
    SLIDING,
    TUMBLING,
    Windowing(7 * MINUTE, 150 * SECOND, watermark_delay=MINUTE),
]


def make_random_readings() -> list[dict]:
    """Generate readings within two hours of the epoch, about a fifth of which arrive late."""
    rng = random.Random(7)
    times = [EPOCH + rng.randrange(-240, 240) * 30 * SECOND for _ in range(300)]
    delays = [rng.choice([0, 0, 0, 0, rng.randrange(30)]) * MINUTE for _ in times]
    return [
        make_reading(
            rng.choice("aab"),
            time,
            heart_rate=float(rng.randrange(200)),
            landed_at=time + delay,
        )
        for time, delay in zip(times, delays, strict=True)
    ]


def floor_to_step(time: datetime, step: timedelta) -> datetime:
    return time - (time - EPOCH) % step


def window_starts(row: dict, windowing: Windowing) -> list[datetime]:
    event_time = parse_iso_timestamp(row["timestamp"])
    candidates = (
        floor_to_step(event_time, windowing.slide) - offset * windowing.slide
        for offset in range(10)
    )
    return [start for start in candidates if event_time < start + windowing.length]


def expected_summary(
    key: tuple[str, datetime], rates: list[float], windowing: Windowing
) -> tuple:
    return (*key, key[1] + windowing.length, fmean(rates), max(rates), len(rates))


@pytest.mark.parametrize("windowing", WINDOW_CONFIGS)
def test_summaries_and_history_match_row_by_row_replay(spark, windowing):
    readings = make_random_readings()
    all_rates = defaultdict(list)
    accepted_rates = defaultdict(list)
    versions = []
    watermark = datetime.min
    batches = group_records(
        (row | {"batch": floor_to_step(row["landed_at"], MINUTE)} for row in readings),
        "batch",
    )
    for batch_start, batch in sorted(batches.items()):
        updated_keys = set()
        for row in batch:
            for start in window_starts(row, windowing):
                all_rates[row["patient_id"], start].append(row["heart_rate"])
                if start + windowing.length > watermark:
                    accepted_rates[row["patient_id"], start].append(row["heart_rate"])
                    updated_keys.add((row["patient_id"], start))
        versions += [
            (*expected_summary(key, accepted_rates[key], windowing), batch_start)
            for key in updated_keys
        ]
        watermark = max(
            watermark,
            *(
                parse_iso_timestamp(row["timestamp"]) - windowing.watermark_delay
                for row in batch
            )
        )
    repaired_rates = {
        key: rates
        for key, rates in all_rates.items()
        if rates != accepted_rates.get(key)
    }

    history = LandingHistory(make_readings_df(spark, readings), MINUTE, windowing)

    assert repaired_rates
    assert_same_rows(rows(history.change_log(), *COLUMNS, "batch_start"), versions)
    for result_df, expected in [
        (
            summarize_windows(
                valid_readings(make_readings_df(spark, readings)), windowing
            ),
            all_rates,
        ),
        (history.final_windows(), accepted_rates),
        (history.repaired_windows(), repaired_rates),
    ]:
        assert_same_rows(
            rows(result_df, *COLUMNS),
            [expected_summary(*window, windowing) for window in expected.items()],
        )


def test_nulls_are_skipped_and_nan_nulls_only_the_affected_vital(spark):
    readings = [
        make_reading(
            "a", make_timestamp(), heart_rate=None, glucose=math.nan, spo2=None
        ),
        make_reading("a", make_timestamp(seconds=1), heart_rate=70.0, spo2=None),
    ]

    result_df = summarize_windows(
        valid_readings(make_readings_df(spark, readings)), TUMBLING
    )

    columns = (
        "avg_hr",
        "avg_glucose",
        "max_glucose",
        "avg_spo2",
        "avg_bp_systolic",
        "reading_count",
    )
    assert rows(result_df, *columns) == [(70.0, None, None, None, 120.0, 2)]


def test_windows_are_half_open_and_keyed_by_age_group(spark):
    readings = [
        make_reading("a", make_timestamp("10:00")),
        make_reading("a", make_timestamp("10:04:59.999999")),
        make_reading("a", make_timestamp("10:05")),
        make_reading("a", make_timestamp("10:05"), age_group=None),
    ]

    result_df = summarize_windows(
        valid_readings(make_readings_df(spark, readings)), TUMBLING
    )

    assert_same_rows(
        rows(result_df, "age_group", "window_start", "reading_count"),
        [
            ("adult", make_timestamp("10:00"), 2),
            ("adult", make_timestamp("10:05"), 1),
            (None, make_timestamp("10:05"), 1),
        ],
    )


@pytest.mark.parametrize(
    "settings",
    [{"slide": timedelta(0)}, {"slide": 6 * MINUTE}, {"watermark_delay": -SECOND}],
)
def test_invalid_window_settings_raise(settings):
    with pytest.raises(ValueError):
        Windowing(**settings)
