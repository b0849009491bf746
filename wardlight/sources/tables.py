"""Schemas and readers for the input tables, each a ``<table>.parquet`` file or folder in a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from wardlight.schema import READING_SCHEMA, build_schema

SCHEMAS = {
    "vital_readings": build_schema(READING_SCHEMA, landed_at=TimestampType()),
    "queue_messages": build_schema(
        receipt_id=LongType(),
        message_id=StringType(),
        sent_at=TimestampType(),
        received_at=TimestampType(),
        body=StringType(),
    ),
    "raw_files": build_schema(
        file_path=StringType(), landed_at=TimestampType(), content=StringType()
    ),
    "sealed_messages": build_schema(
        receipt_id=LongType(),
        key_id=LongType(),
        received_at=TimestampType(),
        payload=BinaryType(),
    ),
    "key_ring": build_schema(key_id=LongType(), key_bytes=BinaryType()),
    "patient_roster": build_schema(
        patient_id=StringType(), age_group=StringType(), listed_at=TimestampType()
    ),
    "alert_rules": build_schema(
        rule_id=LongType(),
        profile=StringType(),
        priority=IntegerType(),
        age_group=StringType(),
        measure_name=StringType(),
        comparison=StringType(),
        limit_value=DoubleType(),
        rule_name=StringType(),
    ),
    "alert_outbox": build_schema(
        alert_id=LongType(),
        batch_id=LongType(),
        queued_at=TimestampType(),
        patient_id=StringType(),
        subject=StringType(),
        message=StringType(),
    ),
    "alert_attempts": build_schema(
        attempt_id=LongType(),
        alert_id=LongType(),
        attempted_at=TimestampType(),
        status=StringType(),
        receipt=StringType(),
        error_text=StringType(),
    ),
}

# Source formats that require an explicit schema; all others provide their own.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a file stream."""
    # A streaming source rejects the path of a single file, but a glob can match either a file or a folder.
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )


def to_queue_schema(
    messages: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform a batch or streaming DataFrame of messages to the ``queue_messages`` schema.

    ``column_mapping`` maps target to source column names, such as ``{"body": "value"}``. Only the body is required:
    ``received_at`` defaults to the batch timestamp, and other missing columns are null.
    """
    schema, source_columns = SCHEMAS["queue_messages"], {
        "body": "body",
        **(column_mapping or {}),
    }
    if unknown := source_columns.keys() - set(schema.names):
        raise ValueError(f"deliveries have no column {', '.join(sorted(unknown))}")
    source_columns = {name: name for name in messages.columns} | source_columns
    exprs = {
        name: col(source_columns[name]) if name in source_columns else lit(None)
        for name in schema.names
    }
    typed = messages.select(
        *(exprs[field.name].cast(field.dataType).alias(field.name) for field in schema)
    )
    return typed.withColumn("received_at", coalesce("received_at", current_timestamp()))


def stream_queue(
    spark: SparkSession,
    path: str | None,
    source_format: str,
    options: Mapping[str, str],
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Read messages from any streaming source and conform them with `to_queue_schema`."""
    source_schema = build_schema(
        **{
            column_mapping.get(field.name, field.name): field.dataType
            for field in SCHEMAS["queue_messages"]
        }
    )
    read_schema = source_schema if source_format in _FILE_FORMATS else None
    return to_queue_schema(
        spark.readStream.load(path, source_format, read_schema, **options),
        column_mapping,
    )
