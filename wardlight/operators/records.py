"""Longitudinal records: one row per patient and day, updated incrementally by later loads.

Each record stores partial aggregates, the monitored minutes of the day (at most 1,440) and the
landing dates already applied. Tracking those dates per row makes applying a load idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    pmod,
    size,
)

from wardlight.functions.times import DAY, MINUTE, period_number, utc_date
from wardlight.operators.windows import (
    measure_columns,
    merge_partial_aggregates,
    totals,
)

RECORD_KEY = ("patient_id", "event_date")


def aggregate_daily_loads(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates of usable readings by patient, event date and ``landed_date``."""
    minute_of_day = pmod(period_number("event_time", MINUTE), lit(DAY // MINUTE)).cast(
        "short"
    )
    return readings.groupBy(
        "patient_id",
        utc_date("event_time").alias("event_date"),
        utc_date("landed_at").alias("landed_date"),
    ).agg(
        *totals(),
        F.min("spo2").alias("min_spo2"),
        collect_set(minute_of_day).alias("minutes"),
    )


def loads_to_records(loads: DataFrame) -> DataFrame:
    """Convert the output of `aggregate_daily_loads` to the stored record schema."""
    return loads.withColumn("landed_dates", array("landed_date")).drop("landed_date")


def merge_records(records: DataFrame) -> DataFrame:
    """Merge records from disjoint loads into one record per patient and day."""
    return records.groupBy(*RECORD_KEY).agg(
        *merge_partial_aggregates(),
        F.min("min_spo2").alias("min_spo2"),
        array_distinct(flatten(collect_list("minutes"))).alias("minutes"),
        flatten(collect_list("landed_dates")).alias("landed_dates"),
    )


def apply_loads(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Merge ``loads`` into ``records``, skipping rows that have already been applied."""
    applied_loads = records.select(
        *RECORD_KEY, explode("landed_dates").alias("landed_date")
    )
    new_loads = loads.join(applied_loads, [*RECORD_KEY, "landed_date"], "left_anti")
    return merge_records(records.unionByName(loads_to_records(new_loads)))


def format_records(records: DataFrame) -> DataFrame:
    """Convert records to the output schema: monitored minutes, means, reading count and extremes."""
    monitored_minutes = size("minutes").cast("long").alias("monitored_minutes")
    return records.select(
        *RECORD_KEY, monitored_minutes, *measure_columns(), "min_spo2"
    )
