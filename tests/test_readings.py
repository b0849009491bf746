"""Tests for event time parsing, validation and cleaning. Invalid values are synthetic."""

import math
from datetime import date, datetime

from pyspark.sql.functions import col

from tests.build import make_timestamp, make_readings_df, make_reading
from tests.compare import assert_same_rows, records, rows
from wardlight.functions.times import (
    HOUR,
    floor_time,
    parse_utc_timestamp,
    utc_date,
    format_utc_timestamp,
)
from wardlight.operators.readings import (
    cleaned_readings,
    get_usable_readings,
    valid_readings,
    with_event_time,
)
from wardlight.schema import VITALS

VALID_TIMESTAMPS = {
    "2024-02-28T10:00:30": make_timestamp("10:00:30"),
    "2024-02-28T10:00:30Z": make_timestamp("10:00:30"),
    "2024-02-28T10:00:30+00:00": make_timestamp("10:00:30"),
    "2024-02-28T12:00:30+02:00": make_timestamp("10:00:30"),
    "2024-02-28T15:30:30.5+05:30": make_timestamp("10:00:30.500"),
    "2024-02-27T23:00:30.123-11:00": make_timestamp("10:00:30.123"),
    "2024-02-28T10:00:30.123456789": make_timestamp("10:00:30.123456"),
    "2024-02-29T00:00:00Z": make_timestamp("00:00", day=1),
    # This local time does not exist in the session's time zone.
    "2024-09-29T03:00:00": datetime(2024, 9, 29, 3),
    "0001-01-01T00:00:00Z": datetime.min,
    "9999-12-31T23:59:59.999999Z": datetime.max,
}
INVALID_TIMESTAMPS = [
    None,
    "",
    "clock not set",
    "now",
    "2024",
    "1709114400",
    "28/02/2024 10:00",
    "28-02-2024T10:00:30Z",
    "10:00:30",
    "T10:00:30.123+02:00",
    "2023-02-29T10:00:00Z",
    "2024-13-01T10:00:00Z",
    "2024-02-28T24:00:00Z",
    "2024-02-28T10:61:00",
    "2024-02-28T10:00:60Z",
    "2024-02-28T10:00:30+25:00",
    "2024-02-28T10:00:30 and a bit",
]


def test_parses_only_valid_iso_timestamps(spark):
    readings_df = make_readings_df(
        spark,
        [
            make_reading("a", make_timestamp(), timestamp=text)
            for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
        ],
    )

    assert dict(
        rows(with_event_time(readings_df), "timestamp", "event_time")
    ) == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)


def test_time_functions_use_utc_before_and_after_epoch(spark):
    times = [datetime(1969, 12, 31, 23, 59, 59), make_timestamp("23:30:01")]
    result_df = valid_readings(
        make_readings_df(spark, [make_reading("a", time) for time in times])
    ).select(
        floor_time("event_time", HOUR).alias("hour"),
        utc_date("event_time").alias("date"),
        format_utc_timestamp("event_time").alias("text"),
        parse_utc_timestamp(format_utc_timestamp("event_time")).alias("time"),
    )

    assert rows(result_df) == [
        (
            datetime(1969, 12, 31, 23),
            date(1969, 12, 31),
            "1969-12-31 23:59:59",
            times[0],
        ),
        (make_timestamp("23:00"), date(2024, 2, 28), "2024-02-28 23:30:01", times[1]),
    ]


def test_valid_readings_require_non_null_patient_id_and_parsable_timestamp(spark):
    readings = [
        make_reading(patient_id, make_timestamp())
        for patient_id in (None, "", " a", "a", "a")
    ]
    readings.append(make_reading("b", make_timestamp(), timestamp="junk"))

    assert rows(valid_readings(make_readings_df(spark, readings)), "patient_id") == [
        ("",),
        (" a",),
        ("a",),
        ("a",),
    ]


def test_cleaning_nulls_range_checked_vitals_outside_inclusive_bounds(spark):
    values = [-0.1, 0.0, 300.0, 300.1, 1000.0, 1000.1, math.inf, math.nan]
    readings_df = make_readings_df(
        spark,
        [
            make_reading(str(value), make_timestamp(), **dict.fromkeys(VITALS, value))
            for value in values
        ],
    )

    def clean(value: float, upper_bound: float) -> float | None:
        return value if 0 <= value <= upper_bound else None

    expected = [
        (str(v), clean(v, 300), clean(v, 300), v, clean(v, 1000), v) for v in values
    ]
    assert_same_rows(
        rows(cleaned_readings(readings_df), "patient_id", *VITALS), expected
    )
    assert_same_rows(
        rows(cleaned_readings(cleaned_readings(readings_df)), "patient_id", *VITALS),
        expected,
    )
    assert rows(
        get_usable_readings(readings_df).filter(col("patient_id") == "nan"), *VITALS
    ) == [(None,) * 5]


def test_plausible_ranges_can_be_overridden(spark):
    readings_df = make_readings_df(
        spark, [make_reading("a", make_timestamp(), heart_rate=400.0, spo2=250.0)]
    )

    (cleaned,) = records(cleaned_readings(readings_df, {"spo2": (0, 100)}))

    assert (cleaned["heart_rate"], cleaned["spo2"]) == (400.0, None)
