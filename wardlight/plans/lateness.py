"""Analyze how triggers and the watermark affect the monitor's results, and backfill dropped late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wardlight.functions.times import DAY, utc_date
from wardlight.operators.keyed import null_safe_join
from wardlight.operators.lateness import LandingHistory
from wardlight.operators.rules import rule_name
from wardlight.plans import inputs
from wardlight.schema import MEAN_COLUMNS, WINDOW_KEY
from wardlight.sources.parquet import iter_partitions, write_and_read
from wardlight.sources.stores import window_table
from wardlight.workspace import new_scratch_path, scratch


def replay_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each 30-second trigger would have read, dropped, updated and alerted on."""
    return LandingHistory(inputs.load_landed_readings(spark, data_dir)).trigger_report()


def repeated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how soon and how often each open window alerts, and which alerts later readings retract."""
    return LandingHistory(inputs.load_landed_readings(spark, data_dir)).alert_history()


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the readings each candidate watermark delay would drop, to help tune the delay."""
    return LandingHistory(inputs.load_landed_readings(spark, data_dir)).delay_sweep()


def merge_latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monitor's change log by date, then upsert each partition into a table of latest versions."""
    base_path = new_scratch_path(spark, "latest-windows")
    versions = LandingHistory(inputs.load_landed_readings(spark, data_dir)).change_log()
    change_log = write_and_read(
        versions.withColumn("batch_date", utc_date("batch_start")),
        f"{base_path}/log",
        "batch_date",
    )
    latest_table = window_table(
        spark, f"{base_path}/current", versions.schema, precedence=["batch_start"]
    )
    for changes in iter_partitions(change_log, "batch_date"):
        latest_table.upsert(changes)
    return latest_table.read()


def repair_late_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert windows that dropped late readings under daily batches, and compare their findings."""
    history = LandingHistory(
        inputs.load_landed_readings(spark, data_dir), batch_length=DAY
    )
    table = window_table(spark, new_scratch_path(spark, "windows"))
    with scratch(spark) as materialize:
        table.upsert(materialize(history.final_windows()))
    before_repair = table.read().select(
        *WINDOW_KEY,
        col("reading_count").alias("stored_count"),
        rule_name().alias("rule_before"),
    )
    with scratch(spark) as materialize:
        table.upsert(materialize(history.repaired_windows()))
    repaired = null_safe_join(table.read(), before_repair, WINDOW_KEY, "left").filter(
        "NOT reading_count <=> stored_count"
    )
    return repaired.select(
        *WINDOW_KEY,
        *MEAN_COLUMNS.values(),
        "reading_count",
        coalesce("stored_count", lit(0)).alias("stored_count"),
        "rule_before",
        rule_name().alias("rule_after"),
    )
