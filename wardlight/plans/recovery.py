"""Failure recovery scenarios: stop, crash and restart the jobs on real input, then audit their output."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, unix_micros, when

from wardlight.operators.assessment import MODEL_FINDING
from wardlight.operators.keyed import null_safe_join
from wardlight.plans import inputs
from wardlight.schema import SERIES_KEY, SUMMARY_SCHEMA, VITALS, WINDOW_KEY
from wardlight.sources.stores import with_typed_bounds
from wardlight.sources.tables import read_table
from wardlight.streaming.monitor import Monitor
from wardlight.streaming.queries import await_all
from wardlight.streaming.replay import Replay

_INJECTED_CRASH_MESSAGE = "planned crash between storing and alerting"


class _CrashingMonitor(Monitor):
    def raise_alerts(self, stored_df: DataFrame, batch_id: int) -> None:
        raise InterruptedError(_INJECTED_CRASH_MESSAGE)


def land_queue_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each run adds when the landing job stops midway through the queue's time range and resumes.

    A third run has no new input; a ``RuntimeError`` is raised if it still writes a file.
    """
    messages = read_table(spark, data_dir, "queue_messages")
    received_micros = unix_micros("received_at")
    doubled_midpoint = messages.agg(
        F.min(received_micros) + F.max(received_micros)
    ).first()[0]
    replay = Replay(spark)
    queue_stream = replay.stream_rows(
        messages, when(2 * received_micros <= doubled_midpoint, 1).otherwise(2)
    )
    landing = inputs.create_landing(spark)

    def run_landing() -> DataFrame:
        replay.release_next()
        await_all(landing.start(queue_stream))
        outcomes = {"landed": landing.lines(), "quarantined": landing.quarantined()}
        return DataFrame.union(
            *(
                df.select(lit(outcome).alias("outcome"))
                for outcome, df in outcomes.items()
            )
        )

    # Each DataFrame snapshots the file listing when it is created.
    after_first = run_landing()
    after_second = run_landing()
    after_third = run_landing()
    if set(after_third.inputFiles()) != set(after_second.inputFiles()):
        raise RuntimeError("the landing wrote files although nothing had arrived")
    return (
        after_first.withColumn("run", lit(1))
        .union(after_second.withColumn("run", lit(2)))
        .groupBy("outcome")
        .agg(expr("count_if(run = 1) AS first"), expr("count_if(run = 2) AS total"))
        .selectExpr(
            "stack(2, 1, outcome, first, 2, outcome, total - first) AS (run_number, outcome, record_count)"
        )
        .filter("record_count > 0")
    )


def monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's latest version, version count and rule alert count after a stop and a crash.

    The monitor processes all but the latest day and stops. It resumes with the latest day and crashes after
    writing that batch, restarts to replay it, and restarts once more with no new input.
    """
    landed = inputs.load_landed_readings(spark, data_dir).select(
        *SERIES_KEY, *VITALS, "timestamp", "landed_at"
    )
    replay = Replay(spark)
    is_history = col("landed_at") < inputs.get_latest_day_start(spark, data_dir)
    readings = replay.stream_rows(
        landed, when(is_history, "history").otherwise("newest")
    )
    monitor = inputs.create_dry_run_monitor(spark)
    with replay.sized_tasks():
        while partition := replay.release_next():
            if partition == "newest":
                _crash_after_storing(_CrashingMonitor(spark, monitor.folder), readings)
            await_all(monitor.start(readings))
        await_all(monitor.start(readings))

    rule_alert_counts = (
        monitor.outbox.alerts.read()
        .filter(col("alert_type") != MODEL_FINDING)
        .groupBy(*WINDOW_KEY)
        .agg(count_distinct("alert_id").alias("rule_alerts"))
    )
    return null_safe_join(
        with_typed_bounds(monitor.store.latest()), rule_alert_counts, WINDOW_KEY, "left"
    ).selectExpr(
        *SUMMARY_SCHEMA.names,
        "rule_anomaly",
        "stored_versions",
        "coalesce(rule_alerts, 0) AS rule_alerts",
    )


def _crash_after_storing(monitor: _CrashingMonitor, readings: DataFrame) -> None:
    try:
        await_all(monitor.start(readings))
    except StreamingQueryException as error:
        if _INJECTED_CRASH_MESSAGE not in str(error):
            raise
