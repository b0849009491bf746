"""Queries that compose, deliver and triage rule-based alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlight.operators import triage
from wardlight.operators.alerts import VITAL_TEXTS, compose_alerts
from wardlight.operators.deliveries import delivery_report
from wardlight.operators.rules import evaluate_rules
from wardlight.plans import inputs
from wardlight.schema import WINDOW_KEY
from wardlight.settings import AlertStyle
from wardlight.sources.outbox import Outbox, RedeliveryLog
from wardlight.sources.publishers import MAX_SUBJECT, DeliveryError, FolderPublisher
from wardlight.sources.tables import read_table
from wardlight.workspace import new_scratch_path


def alerts_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a detailed caregiver alert for every window that breaches a rule."""
    return _build_alerts(spark, data_dir, AlertStyle.DETAILED).select(
        *WINDOW_KEY,
        "alert_id",
        "alert_type",
        "subject",
        "reading_count",
        *VITAL_TEXTS,
        "message",
    )


def alerts_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short pager alert for every window that breaches a rule under the brief alert style."""
    alerts = _build_alerts(spark, data_dir, AlertStyle.BRIEF)
    return alerts.select(*WINDOW_KEY, "alert_type", "subject", *VITAL_TEXTS, "message")


def alert_delivery_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the delivery of all detailed alerts, continuing after failures, and return each alert's status."""
    outbox = Outbox(spark, new_scratch_path(spark, "alerts"))
    outbox.alerts.write(_build_alerts(spark, data_dir, AlertStyle.DETAILED), batch_id=0)
    outbox.deliver(0, FolderPublisher(spark, f"{outbox.folder}/published", MAX_SUBJECT))
    return outbox.deliveries.read_batch(0).drop("receipt", "attempted_at")


def alert_delivery_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a fail-fast delivery of the brief alerts and return the alerts that were received.

    If delivery fails because a subject is too long, the same outbox is retried with truncated subjects.
    """
    outbox = Outbox(spark, new_scratch_path(spark, "alerts"))
    outbox.alerts.write(_build_alerts(spark, data_dir, AlertStyle.BRIEF), batch_id=0)
    published_dir = f"{outbox.folder}/published"
    publisher = FolderPublisher(spark, published_dir, MAX_SUBJECT)
    first_run_failed = False
    try:
        outbox.deliver(0, publisher, fail_fast=True)
    except DeliveryError:
        first_run_failed = True
        outbox.deliver(
            0,
            FolderPublisher(spark, published_dir, MAX_SUBJECT, cut_subjects=True),
            fail_fast=True,
        )
    received = (
        publisher.received(spark).select("alert_id", "delivered_subject").distinct()
    )
    return received.join(outbox.alerts.read_batch(0), "alert_id").select(
        *WINDOW_KEY,
        "alert_id",
        "delivered_subject",
        (col("delivered_subject") != col("subject")).alias("was_cut"),
        lit(first_run_failed).alias("first_run_failed"),
    )


def alert_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the redelivery of all queued alerts that failed or were never attempted, and return the outcomes.

    A second run on the same log then retries only the alerts that failed again.
    """
    alerts, attempts = (
        read_table(spark, data_dir, table)
        for table in ("alert_outbox", "alert_attempts")
    )
    scratch_dir = new_scratch_path(spark, "redelivery")
    log = RedeliveryLog(spark, f"{scratch_dir}/log")
    publisher = FolderPublisher(spark, f"{scratch_dir}/published", MAX_SUBJECT)
    outcomes = log.redeliver(alerts, attempts, publisher)
    log.redeliver(alerts, attempts, publisher)
    return outcomes.drop("attempted_at")


def alert_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly delivery latency and counts of delivered, failed and duplicated alerts."""
    return delivery_report(
        read_table(spark, data_dir, "alert_outbox"),
        read_table(spark, data_dir, "alert_attempts"),
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge repeated alerts from overlapping windows into clinical episodes with a start, end and worst value."""
    return triage.find_episodes(inputs.load_sliding_windows(spark, data_dir))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages left after rate limiting each patient and rule to one page every 15 minutes."""
    return triage.apply_alert_cooldown(inputs.load_sliding_windows(spark, data_dir))


def top_alerting_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily review list of the 20 patients with the most flagged windows."""
    return triage.build_review_list(inputs.load_sliding_windows(spark, data_dir))


def _build_alerts(spark: SparkSession, data_dir: str, style: AlertStyle) -> DataFrame:
    return compose_alerts(
        evaluate_rules(inputs.load_sliding_windows(spark, data_dir), style=style), style
    )
