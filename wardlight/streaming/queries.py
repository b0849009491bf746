"""Shared helpers for starting and monitoring streaming queries."""

import logging
import threading
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlight.functions.times import interval
from wardlight.workspace import session_settings

logger = logging.getLogger(__name__)

# Processing-time trigger interval. ``None`` means availableNow: process all pending input, then stop.
Trigger = timedelta | None

_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Use RocksDB, as a backlog batch creates more window state than fits on the heap. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINTING_CONF: "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.RLock()


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    flush: bool = False,
) -> StreamingQuery:
    """Start a query with at most one stateful operator, or resume it from ``checkpoint``.

    By default, Spark filters late rows against the previous batch's watermark to support chained stateful operators,
    so lateness depends on whether a no-data batch ran in between. Here, a batch's watermark is always derived from
    all earlier batches. No-data batches, enabled by ``flush``, are then needed only to emit results and evict
    closed-window state once the watermark advances.
    """
    settings = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(flush).lower(),
        # Merge session windows within each partition first to avoid shuffling every reading of a hot key.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        **{
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_SETTINGS.items()
        },
    }
    trigger_options = (
        {"availableNow": True}
        if trigger is None
        else {"processingTime": interval(trigger)}
    )
    with _query_start_lock, session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


def start_windowed_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    flush: bool = False,
) -> StreamingQuery:
    """Call `start_query` for a windowed query, where a backlog opens and closes far more windows than remain open.

    An availableNow run checkpoints state snapshots instead of a changelog, unless the session overrides this.
    Replaying a changelog would force the next run to open and close all those windows again.
    """
    with _query_start_lock:
        changelog_enabled = spark.conf.get(
            _CHANGELOG_CHECKPOINTING_CONF, str(trigger is not None).lower()
        )
        with session_settings(
            spark, {_CHANGELOG_CHECKPOINTING_CONF: changelog_enabled}
        ):
            return start_query(spark, writer, checkpoint, trigger, flush)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate, logging the number of rows dropped by their watermarks.

    If one fails, or the wait is interrupted, the others are stopped.
    """
    last_logged_batch = {query.id: -1 for query in queries}
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(5)]
            for query in queries:
                last_logged_batch[query.id] = _log_late_rows(
                    query, after=last_logged_batch[query.id]
                )
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def _log_late_rows(query: StreamingQuery, after: int) -> int:
    """Log dropped-row counts for batch IDs above ``after``. Return the last ID logged, or ``after`` if none was."""
    for progress in query.recentProgress:
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count and progress.batchId > after:
            logger.warning(
                "batch %d: %d updates came too late for the watermark",
                progress.batchId,
                dropped_count,
            )
            after = progress.batchId
    return after
