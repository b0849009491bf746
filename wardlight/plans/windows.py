"""Batch and streaming window aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from wardlight.functions.times import utc_date
from wardlight.operators.readings import (
    get_latest_landing_time,
    get_usable_readings,
    valid_readings,
)
from wardlight.operators.rules import rule_label
from wardlight.operators.windows import summarize_windows
from wardlight.plans import inputs
from wardlight.schema import SERIES_KEY, SUMMARY_SCHEMA, VITALS
from wardlight.settings import TUMBLING
from wardlight.sources.tables import stream_table
from wardlight.streaming.bedside import BedsideBoard
from wardlight.streaming.late import LateReadingsTable
from wardlight.streaming.queries import await_all
from wardlight.streaming.replay import Replay
from wardlight.streaming.sessions import WearSessions
from wardlight.streaming.windows import ClosedWindows, LiveWindows, WindowChangeLog
from wardlight.workspace import limit_partition_size, new_scratch_path


def window_sliding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's means, peaks and reading count over five-minute windows with a one-minute slide."""
    return inputs.load_sliding_windows(spark, data_dir)


def window_tumbling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's means, peaks and reading count over five-minute tumbling windows."""
    return summarize_windows(inputs.load_valid_readings(spark, data_dir), TUMBLING)


def stream_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a live table with the latest version of every sliding window."""
    readings = valid_readings(stream_table(spark, data_dir, "vital_readings"))
    table = LiveWindows(
        summarize_windows(readings), new_scratch_path(spark, "live-windows")
    )
    await_all(table.start())
    return table.read()


def stream_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding windows' change log, replaying one micro-batch per landing date."""
    replay = Replay(spark)
    change_log = WindowChangeLog(
        _summarize_daily_batches(replay, inputs.load_landed_readings(spark, data_dir)),
        new_scratch_path(spark, "change-log"),
    )
    landed_date = replay.run(change_log.start).cast("date")
    return change_log.read().select(
        landed_date.alias("landed_date"), *SUMMARY_SCHEMA.names
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each window and its rule finding once, when the watermark closes it, using one batch per landing date."""
    replay = Replay(spark)
    labelled_windows = _summarize_daily_batches(
        replay, inputs.load_landed_readings(spark, data_dir)
    ).withColumn("rule_anomaly", coalesce(rule_label(), lit("")))
    table = ClosedWindows(labelled_windows, new_scratch_path(spark, "closed-windows"))
    replay.run(table.start)
    return table.read()


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that arrive after some of their windows have expired, using one batch per landing date."""
    replay = Replay(spark)
    readings = valid_readings(
        replay.stream_rows(
            inputs.load_landed_readings(spark, data_dir), utc_date("landed_at")
        )
    )
    table = LateReadingsTable(readings, new_scratch_path(spark, "late-readings"))
    replay.run(table.start)
    return table.read().select(
        "patient_id",
        "device_id",
        "event_time",
        "landed_at",
        "closed_through",
        "windows_lost",
    )


def stream_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into a bedside board with each patient's latest plausible value of each vital."""
    readings = get_usable_readings(stream_table(spark, data_dir, "vital_readings"))
    board = BedsideBoard(readings, new_scratch_path(spark, "bedside"))
    await_all(board.start())
    return board.read()


def stream_wear_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings per patient and device, and report whether the signal has since been lost."""
    readings = valid_readings(stream_table(spark, data_dir, "vital_readings"))
    sessions = WearSessions(readings, new_scratch_path(spark, "sessions"))
    with limit_partition_size(spark):
        await_all(sessions.start())
    return sessions.read(
        now=get_latest_landing_time(inputs.load_landed_readings(spark, data_dir))
    )


def _summarize_daily_batches(replay: Replay, landed: DataFrame) -> DataFrame:
    projected = landed.select(*SERIES_KEY, *VITALS, "timestamp", "landed_at")
    return summarize_windows(
        valid_readings(replay.stream_rows(projected, utc_date("landed_at")))
    )
