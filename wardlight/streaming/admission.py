"""Admission control for raw files, and a log of which micro-batch processed each one."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from wardlight.operators.ordering import with_row_index
from wardlight.operators.readings import is_valid, with_event_time
from wardlight.schema import build_schema
from wardlight.settings import FILES_PER_TRIGGER, MAX_FILES_PER_TRIGGER
from wardlight.sources.parquet import BatchTable
from wardlight.streaming.queries import Trigger, start_query
from wardlight.workspace import Materializer

_ADMISSION_LOG_SCHEMA = build_schema(
    file_path=StringType(), record_count=LongType(), valid_count=LongType()
)


def choose_files_per_trigger(
    pending_files: int,
    file_limit: int = FILES_PER_TRIGGER,
    ceiling: int = MAX_FILES_PER_TRIGGER,
    target_batches: int = 8,
) -> int:
    """Return ``file_limit``, raised up to ``ceiling`` if needed to clear the backlog in ``target_batches``."""
    if file_limit < 1:
        raise ValueError("file_limit must be at least 1")
    return max(file_limit, min(math.ceil(pending_files / target_batches), ceiling))


def assign_admission_batches(
    files: DataFrame, file_limit: int, materialize: Materializer
) -> DataFrame:
    """Add a ``turn`` column with each raw file's batch number, zero-padded so that it sorts correctly as a string.

    Files are ordered by ``landed_at`` and then by path. Spark itself orders by modification time, which it truncates
    to milliseconds and which cannot be set on every store.
    """
    order_by = ["landed_at", "file_path"]
    batch_number = expr(f"lpad(place div {file_limit}, 12, '0')").alias("turn")
    return files.join(
        with_row_index(files.select(*order_by), order_by, materialize).select(
            "file_path", batch_number
        ),
        "file_path",
    )


@dataclass(frozen=True)
class AdmissionLog:
    """Logs the line count, valid reading count and batch ID of each file read by `stream_raw`."""

    raw: DataFrame
    folder: str

    def start(
        self, trigger: Trigger = None, after_batch: Callable[[], None] = lambda: None
    ) -> StreamingQuery:
        """Start or resume the job. ``after_batch`` runs once a batch is logged, before polling for more files."""

        def process_batch(lines: DataFrame, batch_id: int) -> None:
            self._record(lines, batch_id)
            after_batch()

        lines = with_event_time(self.raw).select(
            "file_path", is_valid().alias("is_valid")
        )
        writer = lines.writeStream.foreachBatch(process_batch)
        return start_query(
            self.raw.sparkSession, writer, f"{self.folder}/progress", trigger
        )

    def read(self) -> DataFrame:
        """Return one row per file that has at least one non-blank line."""
        return self._log.read()

    def _record(self, lines: DataFrame, batch_id: int) -> None:
        counts = [
            count("*").alias("record_count"),
            count_if("is_valid").alias("valid_count"),
        ]
        self._log.write(lines.groupBy("file_path").agg(*counts), batch_id)

    @property
    def _log(self) -> BatchTable:
        return BatchTable(
            self.raw.sparkSession, f"{self.folder}/files", _ADMISSION_LOG_SCHEMA
        )
