"""Input loaders and setup helpers shared by most queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from wardlight.functions.times import DAY, HOUR, floor_time
from wardlight.operators.lateness import build_window_versions
from wardlight.operators.readings import (
    get_latest_landing_time,
    get_usable_readings,
    valid_readings,
)
from wardlight.operators.windows import summarize_windows
from wardlight.settings import (
    DEFAULT_MONITOR_SETTINGS,
    RECORDS_PER_FILE,
    MonitorSettings,
)
from wardlight.sources.publishers import FolderPublisher
from wardlight.sources.raw_files import restore_files
from wardlight.sources.tables import read_table
from wardlight.streaming.landing import LandingWriter
from wardlight.streaming.monitor import Monitor
from wardlight.workspace import new_scratch_path


def load_landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed readings, including invalid ones."""
    return read_table(spark, data_dir, "vital_readings")


def load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings that have a patient id and a valid timestamp, using the same validation as the monitor."""
    return valid_readings(load_landed_readings(spark, data_dir))


def load_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid readings with impossible and NaN values removed."""
    return get_usable_readings(load_landed_readings(spark, data_dir))


def load_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid readings over five-minute windows that slide by one minute."""
    return summarize_windows(load_valid_readings(spark, data_dir))


def load_hourly_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each sliding window as of every ``batch_hour`` in which one of its readings landed."""
    readings = load_valid_readings(spark, data_dir).withColumn(
        "batch_start", floor_time("landed_at", HOUR)
    )
    return build_window_versions(readings).withColumnRenamed(
        "batch_start", "batch_hour"
    )


def get_latest_day_start(spark: SparkSession, data_dir: str) -> Column:
    """Return the start of the latest UTC day on which a reading landed."""
    return floor_time(
        get_latest_landing_time(load_landed_readings(spark, data_dir)), DAY
    )


def raw_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the files in the ``raw_files`` table to a new scratch directory and return its path."""
    raw_dir = new_scratch_path(spark, "raw")
    restore_files(read_table(spark, data_dir, "raw_files"), raw_dir)
    return raw_dir


def create_landing(
    spark: SparkSession, records_per_file: int = RECORDS_PER_FILE
) -> LandingWriter:
    """Create a `LandingWriter` that writes to a new scratch directory."""
    scratch_dir = new_scratch_path(spark, "landing")
    return LandingWriter(spark, f"{scratch_dir}/raw", scratch_dir, records_per_file)


def create_dry_run_monitor(
    spark: SparkSession,
    settings: MonitorSettings = DEFAULT_MONITOR_SETTINGS,
    fail_fast: bool = False,
) -> Monitor:
    """Create a `Monitor` in a new scratch directory, publishing alerts to its ``published`` subdirectory."""
    scratch_dir = new_scratch_path(spark, "monitor")
    return Monitor(
        spark,
        scratch_dir,
        settings,
        FolderPublisher(spark, f"{scratch_dir}/published"),
        fail_fast,
    )
