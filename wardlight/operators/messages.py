"""Decrypt message bodies, parse them into readings and report rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    map_keys,
    try_aes_decrypt,
    try_validate_utf8,
    when,
)

from wardlight.functions import json_text
from wardlight.functions.times import parse_timestamp
from wardlight.functions.values import prevent_filter_pushdown
from wardlight.operators.keyed import with_join_hint
from wardlight.schema import READING_SCHEMA, VITALS


def with_reading_fields(df: DataFrame, json_col: str = "body") -> DataFrame:
    """Add ``is_object`` and the ten reading fields, parsed from JSON.

    Field names must match exactly, unknown fields are ignored and duplicate keys keep their last value. A type
    mismatch in a vital nulls only that field; all ten fields are null unless the text is exactly one JSON object.
    The fast path handles nearly all rows; only irregular ones are reparsed with the fallback parser.
    """
    text = col(json_col)
    fast_result = col("_quick")
    fast_reading = expr(
        f"struct({', '.join(f'_quick.{name}' for name in READING_SCHEMA.names)})"
    )
    reading = when(
        json_text.is_fast_parse_valid(fast_result, text), fast_reading
    ).otherwise(json_text.parse_reading_fallback(text))
    fields = {name: col(f"_reading.{name}") for name in READING_SCHEMA.names}
    return (
        df.withColumn(
            "_quick", prevent_filter_pushdown(json_text.parse_reading_fast(text))
        )
        .withColumn("_reading", prevent_filter_pushdown(reading))
        .withColumns({"is_object": col("_reading").isNotNull(), **fields})
        .drop("_quick", "_reading")
    )


def with_all_fields(df: DataFrame, json_col: str = "body") -> DataFrame:
    """Add ``fields``, a map of all top-level fields for `json_text.field_value`; null for a non-object."""
    return df.withColumn(
        "fields", prevent_filter_pushdown(json_text.parse_all_fields(col(json_col)))
    )


def find_unusable_messages(messages: DataFrame) -> DataFrame:
    """Return messages that cannot be assigned to a patient window, each with the first applicable ``reason``."""
    reason = (
        when(
            ~col("is_object"),
            when(json_text.is_json(col("body")), "not_object").otherwise("not_json"),
        )
        .when(col("patient_id").isNull(), "no_patient_id")
        .when(col("timestamp").isNull(), "no_timestamp")
        .when(parse_timestamp(col("timestamp")).isNull(), "bad_timestamp")
    )
    classified_df = with_reading_fields(messages).select(
        *messages.columns, prevent_filter_pushdown(reason).alias("reason")
    )
    return classified_df.filter(col("reason").isNotNull())


def decrypt_payloads(encrypted_df: DataFrame, key_ring: DataFrame) -> DataFrame:
    """Decrypt each AES-GCM payload with the key for its ``key_id``, adding ``status`` and the reading fields.

    ``status`` is ``no_key``, ``undecryptable``, ``not_reading`` or ``ok``. Keys are joined as data and
    dropped immediately, so they appear in neither the result nor logged query plans.
    """
    plaintext = try_aes_decrypt("payload", "key_bytes", lit("GCM"))
    decrypted_df = (
        encrypted_df.join(with_join_hint(key_ring), "key_id", "left")
        .select(
            *encrypted_df.columns,
            col("key_bytes").isNotNull().alias("has_key"),
            plaintext.alias("plain"),
        )
        .withColumn("body", try_validate_utf8(col("plain").cast("string")))
    )
    status = (
        when(~col("has_key"), "no_key")
        .when(col("plain").isNull(), "undecryptable")
        .when(~col("is_object"), "not_reading")
        .otherwise("ok")
    )
    return with_reading_fields(decrypted_df).select(
        *encrypted_df.columns, status.alias("status"), *READING_SCHEMA.names
    )


def compute_field_drift(messages: DataFrame) -> DataFrame:
    """Report schema drift: the delivery count, first/last seen times and verdict per top-level field and JSON type."""
    fields = col("fields")
    field_name = col("field_name")
    actual_type = col("json_type")
    expected_type = when(field_name.isin(*VITALS), "number").otherwise("string")
    verdict = (
        when(~field_name.isin(*READING_SCHEMA.names), "unknown")
        .when((actual_type == "null") | (actual_type == expected_type), "ok")
        .otherwise("mistyped")
    )
    return (
        with_all_fields(messages)
        .withColumn("field_name", explode(array_distinct(map_keys(fields))))
        .withColumn("value", json_text.field_value(fields, field_name))
        .groupBy(field_name, json_text.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("delivery_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .withColumn("verdict", verdict)
    )
