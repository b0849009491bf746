"""Validation and cleaning of readings, for both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from wardlight.functions.times import parse_timestamp
from wardlight.functions.values import prevent_filter_pushdown, nan_to_null
from wardlight.schema import VITALS

# Physiologically plausible ranges, inclusive. Diastolic pressure and SpO2 are not checked.
PLAUSIBLE_RANGES = {
    "heart_rate": (0, 300),
    "bp_systolic": (0, 300),
    "glucose": (0, 1000),
}


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_time`` by parsing ``timestamp``; null if it cannot be parsed."""
    return readings.withColumn(
        "event_time", prevent_filter_pushdown(parse_timestamp(col("timestamp")))
    )


def is_valid() -> Column:
    """Return whether a row from `with_event_time` has a patient id and an event time. Empty ids are valid."""
    return col("patient_id").isNotNull() & col("event_time").isNotNull()


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that have a patient id and a parseable timestamp, with ``event_time`` added."""
    return with_event_time(readings).filter(is_valid())


def plausible_values(
    ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES,
) -> dict[str, Column]:
    """Map each vital in ``ranges`` to an expression that replaces NaN and out-of-range values with null."""
    return {
        vital: when(col(vital).between(*bounds), col(vital))
        for vital, bounds in ranges.items()
    }


def cleaned_readings(
    readings: DataFrame, ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES
) -> DataFrame:
    """Return valid readings with out-of-range values set to null. Rows are kept even if all vitals are null."""
    return valid_readings(readings).withColumns(plausible_values(ranges))


def replace_nan_with_null(readings: DataFrame) -> DataFrame:
    """Replace NaN with null in every vital column."""
    return readings.withColumns({vital: nan_to_null(vital) for vital in VITALS})


def get_usable_readings(readings: DataFrame) -> DataFrame:
    """Return cleaned readings with NaN replaced by null, the input for trends, records and predictions."""
    return replace_nan_with_null(cleaned_readings(readings))


def unpivot_vitals(
    df: DataFrame, id_cols: Sequence[str], vitals: Sequence[str] = VITALS
) -> DataFrame:
    """Unpivot ``vitals`` into ``vital`` and ``value`` columns, dropping null values."""
    return df.unpivot(list(id_cols), list(vitals), "vital", "value").filter(
        col("value").isNotNull()
    )


def get_latest_landing_time(readings: DataFrame) -> Column:
    """Return the latest ``landed_at`` as a literal to allow predicate pushdown, or null if the input is empty."""
    latest_micros = readings.agg(unix_micros(F.max("landed_at"))).first()[0]
    return timestamp_micros(lit(latest_micros).cast("long"))
