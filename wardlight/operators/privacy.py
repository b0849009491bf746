"""De-identification for research: keyed pseudonyms, generalized dates and no device ids."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    datediff,
    lit,
    sha2,
    trunc,
    when,
)

from wardlight.functions.times import SECOND, micros, micros_between, utc_date
from wardlight.operators.keyed import with_join_hint
from wardlight.schema import AGE_GROUPS, VITALS
from wardlight.workspace import Materializer


def with_pseudonym(df: DataFrame, secret: str) -> DataFrame:
    """Replace ``patient_id`` with ``pseudonym``, the SHA-256 of ``<secret>:<patient_id>``.

    The secret is passed as a scalar subquery because a literal would appear in every logged query plan.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    prefix = df.sparkSession.createDataFrame(
        pa.table({"prefix": [f"{secret}:"]})
    ).scalar()
    return df.withColumn("pseudonym", sha2(concat(prefix, "patient_id"), 256)).drop(
        "patient_id"
    )


def to_deidentified_readings(
    readings: DataFrame, secret: str, materializer: Materializer
) -> DataFrame:
    """De-identify usable readings, reducing times to the month and seconds since the patient's first reading in it.

    Non-standard age groups are set to null because a rare spelling could identify a device. The first event
    times, one row per patient and month, are joined using `with_join_hint`. They identify patients, so
    ``materializer`` should use temporary storage.
    """
    monthly = readings.withColumn("event_month", trunc(utc_date("event_time"), "month"))
    first_times = materializer(
        monthly.groupBy("patient_id", "event_month").agg(
            F.min("event_time").alias("origin")
        )
    )
    elapsed_seconds = call_function(
        "div", micros_between("origin", "event_time"), lit(micros(SECOND))
    )
    return with_pseudonym(
        monthly.join(with_join_hint(first_times), ["patient_id", "event_month"]), secret
    ).select(
        "pseudonym",
        when(col("age_group").isin(*AGE_GROUPS), col("age_group")).alias("age_group"),
        "event_month",
        elapsed_seconds.alias("elapsed_seconds"),
        *VITALS,
    )


def to_deidentified_daily_records(records: DataFrame, secret: str) -> DataFrame:
    """De-identify daily records, reducing dates to the month and days since the patient's first record in it."""
    month = trunc("event_date", "month")
    first_day = F.min("event_date").over(Window.partitionBy("pseudonym", month))
    measures = [
        name for name in records.columns if name not in ("patient_id", "event_date")
    ]
    return with_pseudonym(records, secret).select(
        "pseudonym",
        month.alias("event_month"),
        datediff("event_date", first_day).alias("elapsed_days"),
        *measures,
    )
