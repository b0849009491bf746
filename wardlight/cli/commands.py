"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

from argparse import Namespace
from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_first
from pyspark.sql.streaming import StreamingQuery

from wardlight.cli.options import (
    build_settings_group,
    build_monitor_settings,
    get_docstring_summary,
)
from wardlight.functions.times import DAY
from wardlight.models import forest
from wardlight.models.forest_audit import train_and_save
from wardlight.operators.readings import get_usable_readings, valid_readings
from wardlight.operators.records import aggregate_daily_loads
from wardlight.operators.windows import summarize_windows
from wardlight.plans.catalog import QUERIES
from wardlight.schema import READING_SCHEMA
from wardlight.settings import Windowing
from wardlight.sources.archive import Archive
from wardlight.sources.outbox import Outbox, RedeliveryLog
from wardlight.sources.publishers import FolderPublisher, Publisher
from wardlight.sources.raw_files import read_raw, stream_raw
from wardlight.sources.retirement import RawFileRetention
from wardlight.sources.stores import DailyRecordTable
from wardlight.sources.tables import read_table, stream_queue
from wardlight.streaming.bedside import BedsideBoard
from wardlight.streaming.landing import LandingWriter
from wardlight.streaming.late import LateReadingsTable
from wardlight.streaming.monitor import Monitor, monitored_windows
from wardlight.streaming.queries import Trigger, await_all
from wardlight.streaming.repair import Repair
from wardlight.streaming.sessions import WearSessions
from wardlight.streaming.windows import ClosedWindows, LiveWindows
from wardlight.workspace import materialize

# Table factories for the ``follow`` command. Each takes a readings stream, an output directory and window settings.
SIDE_TABLES = {
    "live-windows": lambda df, output_dir, windowing: LiveWindows(
        summarize_windows(valid_readings(df), windowing), output_dir, windowing
    ),
    "closed-windows": lambda df, output_dir, windowing: ClosedWindows(
        summarize_windows(valid_readings(df), windowing), output_dir
    ),
    "late-readings": lambda df, output_dir, windowing: LateReadingsTable(
        valid_readings(df), output_dir, windowing
    ),
    "bedside-board": lambda df, output_dir, _: BedsideBoard(
        get_usable_readings(df), output_dir
    ),
    "wear-sessions": lambda df, output_dir, windowing: WearSessions(
        valid_readings(df), output_dir, watermark_delay=windowing.watermark_delay
    ),
}


def land(spark: SparkSession, options: Namespace) -> None:
    """Ingest queue messages into raw JSON Lines files, and quarantine bodies that are not valid JSON."""
    await_all(_start_landing(spark, options))


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Stream the raw directory to aggregate, evaluate and store each patient's windows, and raise alerts."""
    await_all(_start_on_raw_stream(_build_monitor(spark, options), options))


def chain(spark: SparkSession, options: Namespace) -> None:
    """Run the landing and monitor streams together. Each resumes from its own checkpoint."""
    job = _build_monitor(spark, options)
    landing_query = _start_landing(spark, options, followers=[job.progress])
    if options.once:
        await_all(landing_query)
    await_all(landing_query, _start_on_raw_stream(job, options))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Process the entire raw directory as one batch without dropping late data. A rerun overwrites that batch."""
    _build_monitor(spark, options).backfill(read_raw(spark, options.raw))


def repair(spark: SparkSession, options: Namespace) -> None:
    """Restore late data dropped by the watermark to a stopped monitor's store, and alert on new findings."""
    report_df = Repair(_build_monitor(spark, options)).run(read_raw(spark, options.raw))
    report_df.groupBy("rule_before", "rule_after", "alert_raised").count().show(
        100, truncate=False
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a monitor's files for completed days, and list the superseded directories."""
    job = Monitor(spark, options.output)
    job.compact(options.target_mb * 2**20)
    for path in (path for table in job.tables for path in table.superseded()):
        print(path)


def redeliver(spark: SparkSession, options: Namespace) -> None:
    """Publish failed or unattempted alerts from a stopped monitor's outbox or an external outbox."""
    publisher = _get_publisher(spark, options)
    if publisher is None:
        raise SystemExit("give --publisher or --dry-run")
    if bool(options.outbox) != bool(options.attempts):
        raise SystemExit("give --outbox and --attempts together")
    if options.outbox:
        alerts_df = spark.read.parquet(options.outbox)
        attempts_df = spark.read.parquet(options.attempts)
        redelivery_log = RedeliveryLog(
            spark, f"{options.output}/redeliveries", alerts_df.drop("message").schema
        )
        outcomes_df = redelivery_log.redeliver(
            alerts_df, attempts_df, publisher, options.fail_fast
        )
    else:
        outcomes_df = Outbox(spark, options.output).redeliver(
            publisher, options.fail_fast
        )
    outcomes_df.groupBy("status").count().show()


def train(spark: SparkSession, options: Namespace) -> None:
    """Train and save a forest model on the entire raw directory, so monitor scores are comparable across batches."""
    settings = build_monitor_settings(options)
    if not train_and_save(
        monitored_windows(read_raw(spark, options.raw), settings),
        options.output,
        settings.forest,
    ):
        raise SystemExit(
            f"{options.raw} has fewer than {settings.forest.min_rows} complete windows"
        )


def follow(spark: SparkSession, options: Namespace) -> None:
    """Stream the raw directory into one of the side tables, independently of the monitor."""
    readings_df = _read_raw_stream(spark, options).select(
        "file_path", *READING_SCHEMA.names
    )
    job = SIDE_TABLES[options.name](
        readings_df, options.output, build_settings_group(Windowing, options)
    )
    await_all(job.start(_get_trigger(options)))


def archive(spark: SparkSession, options: Namespace) -> None:
    """Compact the entire raw directory into a Parquet archive partitioned by event date, and show its inventory."""
    target = Archive(spark, options.output)
    target.compact(options.raw)
    target.inventory().orderBy(desc_nulls_first("event_date")).show(truncate=False)


def records(spark: SparkSession, options: Namespace) -> None:
    """Merge the readings for one completed landing date into the daily records. The merge is idempotent."""
    day_start = datetime.combine(options.date, time(), UTC)
    readings_df = read_table(spark, options.data, "vital_readings")
    daily_readings_df = readings_df.filter(
        (col("landed_at") >= day_start) & (col("landed_at") < day_start + DAY)
    )
    DailyRecordTable(spark, options.output).merge(
        materialize(aggregate_daily_loads(get_usable_readings(daily_readings_df)))
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in query on a data directory."""
    result_df = QUERIES[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def queries() -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:<26}{get_docstring_summary(query_fn)}")


def _get_trigger(options: Namespace) -> Trigger:
    return None if options.once else options.trigger


def _start_landing(
    spark: SparkSession, options: Namespace, followers: Sequence[str] = ()
) -> StreamingQuery:
    source_options = dict(options.source_option or ())
    column_mapping = dict(options.column or ())
    messages_df = stream_queue(
        spark, options.source, options.source_format, source_options, column_mapping
    )
    archive_dir = options.archive or f"{options.output}/archive"
    retention = options.keep_days and RawFileRetention(
        spark, archive_dir, options.keep_days, [*followers, *options.wait_for]
    )
    landing = LandingWriter(
        spark,
        options.raw,
        f"{options.output}/landing",
        options.records_per_file,
        retention,
    )
    return landing.start(messages_df, _get_trigger(options))


def _read_raw_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return stream_raw(spark, options.raw, options.files_per_trigger, options.remember)


def _start_on_raw_stream(job: Monitor, options: Namespace) -> StreamingQuery:
    return job.start(_read_raw_stream(job.spark, options), _get_trigger(options))


def _build_monitor(spark: SparkSession, options: Namespace) -> Monitor:
    settings = build_monitor_settings(options)
    model = forest.load_forest(spark, options.model) if options.model else None
    if options.model and model is None:
        raise SystemExit(f"there is no forest at {options.model}")
    return Monitor(
        spark,
        options.output,
        settings,
        _get_publisher(spark, options),
        options.fail_fast,
        model,
    )


def _get_publisher(spark: SparkSession, options: Namespace) -> Publisher | None:
    return (
        FolderPublisher(spark, f"{options.output}/published")
        if options.dry_run
        else options.publisher
    )
