"""Queries that ingest readings from queue messages and raw files into validated, typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    expr,
    lit,
    map_keys,
    sort_array,
)

from wardlight.functions import json_text
from wardlight.operators import messages
from wardlight.operators.readings import cleaned_readings
from wardlight.plans import inputs
from wardlight.schema import READING_SCHEMA
from wardlight.settings import (
    FILES_PER_TRIGGER,
    MAX_FILES_PER_TRIGGER,
    RECORDS_PER_FILE,
)
from wardlight.sources.archive import Archive
from wardlight.sources.parquet import write_and_read
from wardlight.sources.raw_files import read_raw
from wardlight.sources.stores import reading_table, reading_versions
from wardlight.sources.tables import read_table, stream_table
from wardlight.streaming.admission import (
    AdmissionLog,
    choose_files_per_trigger,
    assign_admission_batches,
)
from wardlight.streaming.dedup import MessageDeduplicator
from wardlight.streaming.queries import await_all
from wardlight.streaming.replay import Replay
from wardlight.workspace import limit_partition_size, new_scratch_path, scratch


def land_queue_messages(
    spark: SparkSession, data_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Land queue messages as raw JSON Lines files and return each line's key fields and field names."""
    landing_writer = inputs.create_landing(spark, records_per_file)
    await_all(landing_writer.start(stream_table(spark, data_dir, "queue_messages")))
    fields = col("fields")
    return messages.with_all_fields(landing_writer.lines(), "line").select(
        *(
            json_text.string_value(json_text.field_value(fields, lit(name))).alias(name)
            for name in ("patient_id", "timestamp", "device_id")
        ),
        array_join(sort_array(array_distinct(map_keys(fields))), ",").alias(
            "field_names"
        ),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery into a typed reading. Bodies that are not JSON objects go to a reject partition."""
    decoded = messages.with_reading_fields(
        read_table(spark, data_dir, "queue_messages")
    ).selectExpr(
        "receipt_id",
        *READING_SCHEMA.names,
        "if(is_object, NULL, body) AS rejected_body",
        "if(is_object, 'decoded', 'rejected') AS outcome",
    )
    stored = write_and_read(decoded, new_scratch_path(spark, "decoded"), "outcome")
    return stored.filter("outcome = 'decoded'").select(
        "receipt_id", *READING_SCHEMA.names
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries that cannot be assigned to a patient window, with the rejection reason."""
    unusable = messages.find_unusable_messages(
        read_table(spark, data_dir, "queue_messages")
    )
    columns = ("receipt_id", "message_id", "received_at", "reason", "body")
    return write_and_read(
        unusable.select(*columns), new_scratch_path(spark, "quarantine")
    )


def decrypt_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt each message and return its status and reading. Failed messages are quarantined, still encrypted."""
    encrypted, key_ring = (
        read_table(spark, data_dir, table) for table in ("sealed_messages", "key_ring")
    )
    decrypted = messages.decrypt_payloads(encrypted, key_ring).withColumns(
        {
            "payload": expr("if(status = 'ok', NULL, payload)"),
            "outcome": expr("if(status = 'ok', 'opened', 'quarantined')"),
        }
    )
    stored = write_and_read(decrypted, new_scratch_path(spark, "decrypted"), "outcome")
    return stored.select("receipt_id", "status", *READING_SCHEMA.names)


def encode_readings_json(
    spark: SparkSession, data_dir: str, compression: str = "gzip"
) -> DataFrame:
    """Export all landed readings as JSON Lines for replay, then read back and decode the output.

    Every line repeats the field names, so the files are compressed unless ``compression`` is ``none``. The raw
    file readers support both compressed and uncompressed files.
    """
    export_dir = new_scratch_path(spark, "export")
    lines = inputs.load_landed_readings(spark, data_dir).select(
        json_text.reading_to_json()
    )
    # Compressed files are not splittable, so cap their size regardless of how large the table grows.
    with limit_partition_size(spark):
        lines.write.option("zlib.compress.level", "BEST_SPEED").text(
            export_dir, compression
        )
    return read_raw(spark, export_dir).select(
        col("line").alias("body"),
        json_text.field_count(col("line")).alias("field_count"),
        *READING_SCHEMA.names,
    )


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the fields and JSON types that devices send, and which ones decoding ignores or nulls."""
    return messages.compute_field_drift(read_table(spark, data_dir, "queue_messages"))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the queue stream into a table, keeping the first delivery of each message."""
    job = MessageDeduplicator(
        stream_table(spark, data_dir, "queue_messages"),
        new_scratch_path(spark, "dedup"),
    )
    await_all(job.start())
    return job.read().select(
        "message_id", "receipt_id", "sent_at", "received_at", "body"
    )


def scan_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the reading fields of every non-blank line in the raw directory tree. Malformed lines yield nulls."""
    return read_raw(spark, inputs.raw_folder(spark, data_dir)).select(
        "file_path", *READING_SCHEMA.names
    )


def stream_file_admission(
    spark: SparkSession,
    data_dir: str,
    file_limit: int = FILES_PER_TRIGGER,
    ceiling: int = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Process the raw files in bounded micro-batches, oldest first, and log each file.

    A large backlog increases ``file_limit``, up to ``ceiling``. The job is stopped and restarted during the run:
    after every batch if there are at most eight, otherwise after each eighth of the batches.
    """
    files = read_table(spark, data_dir, "raw_files")
    replay = Replay(spark)
    file_limit = choose_files_per_trigger(files.count(), file_limit, ceiling)
    with scratch(spark) as persist:
        raw_stream = replay.stream_files(
            assign_admission_batches(files, file_limit, persist), col("turn")
        )
    log = AdmissionLog(raw_stream, new_scratch_path(spark, "admission"))
    replay.run_backlog(log.start)
    return log.read().withColumn("file_limit", lit(file_limit))


def archive_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw files into a Parquet archive by event date and return an inventory covering every line."""
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.compact(inputs.raw_folder(spark, data_dir))
    return archive.inventory()


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that have a patient id and a valid timestamp, with the timestamp parsed as ``event_time``."""
    return inputs.load_valid_readings(spark, data_dir).select(
        "patient_id", "device_id", "timestamp", "event_time", "landed_at"
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid readings with impossible heart rate, systolic pressure and glucose values set to null."""
    return cleaned_readings(inputs.load_landed_readings(spark, data_dir)).select(
        *READING_SCHEMA.names, "event_time", "landed_at"
    )


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table with one row per reading, then upsert redeliveries and corrections from the queue."""
    table = reading_table(spark, new_scratch_path(spark, "readings"))
    table.upsert(
        reading_versions(
            inputs.load_landed_readings(spark, data_dir), "landed_at", "stored"
        )
    )
    queued_readings = messages.with_reading_fields(
        read_table(spark, data_dir, "queue_messages")
    )
    with scratch(spark) as persist:
        table.upsert(persist(reading_versions(queued_readings, "received_at", "queue")))
    return table.read()
