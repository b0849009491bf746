"""Column names and schemas shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VITALS = ("heart_rate", "bp_systolic", "bp_diastolic", "glucose", "spo2")
AGE_GROUPS = ("adult", "elderly", "pediatric")

# Summary column names for each vital's mean and, where tracked, its peak.
MEAN_COLUMNS = {
    "heart_rate": "avg_hr",
    "bp_systolic": "avg_bp_systolic",
    "bp_diastolic": "avg_bp_diastolic",
    "glucose": "avg_glucose",
    "spo2": "avg_spo2",
}
PEAK_COLUMNS = {
    "heart_rate": "max_hr",
    "glucose": "max_glucose",
    "bp_systolic": "max_bp_systolic",
}

# Input columns of the anomaly model, in feature vector order.
FEATURES = ("avg_hr", "avg_glucose", "avg_bp_systolic", "avg_bp_diastolic", "avg_spo2")

# Devices may change the age group that they report, so one patient can have several series.
SERIES_KEY = ("patient_id", "age_group")
WINDOW_KEY = (*SERIES_KEY, "window_start")


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


READING_SCHEMA = build_schema(
    patient_id=StringType(),
    age_group=StringType(),
    **dict.fromkeys(VITALS, DoubleType()),
    timestamp=StringType(),
    device_id=StringType(),
    anomaly_type=StringType(),
)

SUMMARY_SCHEMA = build_schema(
    patient_id=StringType(),
    age_group=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    **dict.fromkeys(MEAN_COLUMNS.values(), DoubleType()),
    reading_count=LongType(),
    **dict.fromkeys(PEAK_COLUMNS.values(), DoubleType()),
)
