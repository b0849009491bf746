"""Streaming sinks for window summaries: a live table, a change log and an append-only table of closed windows.

Each job takes the streaming output of `summarize_windows`, optionally with extra columns, and stores its table and
checkpoint under ``folder``. Sums, counts and peaks stay in the state store until the watermark closes their window.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from wardlight.functions.times import micros, utc_date
from wardlight.operators.keyed import null_safe_join
from wardlight.schema import WINDOW_KEY, build_schema
from wardlight.settings import SLIDING, Windowing
from wardlight.sources.parquet import BatchTable, read_or_empty, replace_partitions
from wardlight.streaming.queries import Trigger, start_windowed_query
from wardlight.workspace import caching


@dataclass(frozen=True)
class LiveWindows:
    """A table with the latest version of every window, including open ones.

    A window that the watermark has passed is final, and is written once, to ``settled``. Only ``open``
    windows are rewritten, so the cost of a batch is independent of the table size. Even and odd batches
    write them to different partitions, so a retried batch finds the previous batch's output intact.
    ``windowing`` must match the configuration used to compute the summaries.
    """

    summaries: DataFrame
    folder: str
    windowing: Windowing = SLIDING

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        writer = self.summaries.writeStream.outputMode("update").foreachBatch(
            self._merge
        )
        return start_windowed_query(
            self.summaries.sparkSession,
            writer,
            f"{self.folder}/progress",
            trigger,
            flush=True,
        )

    def read(self) -> DataFrame:
        """Return one row per window, as of the last fully written batch."""
        open_df = self._stored("open")
        batch_id = col("batch_id")
        latest_batch_id = lit(open_df.agg(F.max(batch_id)).first()[0])
        finalized_df = self._stored("settled").filter(batch_id <= latest_batch_id)
        return finalized_df.unionByName(
            open_df.filter(batch_id == latest_batch_id)
        ).drop("batch_id")

    def _merge(self, updates_df: DataFrame, batch_id: int) -> None:
        with caching() as cache:
            merged_df = cache(updates_df)
            if batch_id > 0:
                previous_path = f"{self.folder}/open/parity={(batch_id - 1) % 2}"
                previous_df = read_or_empty(
                    updates_df.sparkSession, previous_path, updates_df.schema
                )
                merged_df = cache(
                    merged_df.unionByName(
                        null_safe_join(previous_df, updates_df, WINDOW_KEY, "left_anti")
                    )
                )
            start_micros = unix_micros("window_start")
            max_start_micros = merged_df.agg(F.max(start_micros)).first()[0]
            if max_start_micros is None:
                return
            # The max event time is at least the latest window start, so the next watermark is past these windows.
            is_finalized = start_micros <= max_start_micros - micros(
                self.windowing.length + self.windowing.watermark_delay
            )
            merged_df = merged_df.withColumn("batch_id", lit(batch_id).cast("long"))
            finalized_df = merged_df.filter(is_finalized).withColumn(
                "window_date", utc_date("window_start")
            )
            replace_partitions(
                finalized_df, f"{self.folder}/settled", "window_date", "batch_id"
            )
            open_df = merged_df.filter(~is_finalized).withColumn(
                "parity", lit(batch_id % 2)
            )
            replace_partitions(open_df, f"{self.folder}/open", "parity")

    def _stored(self, subdir: str) -> DataFrame:
        schema = build_schema(self.summaries.schema, batch_id=LongType())
        return read_or_empty(
            self.summaries.sparkSession, f"{self.folder}/{subdir}", schema
        )


@dataclass(frozen=True)
class WindowChangeLog:
    """A change log with one version of a window for each batch that added a reading to it."""

    summaries: DataFrame
    folder: str

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        writer = self.summaries.writeStream.outputMode("update").foreachBatch(
            self._log.write
        )
        return start_windowed_query(
            self.summaries.sparkSession, writer, f"{self.folder}/progress", trigger
        )

    def read(self) -> DataFrame:
        """Return all window versions with their ``batch_id``."""
        return self._log.read()

    @property
    def _log(self) -> BatchTable:
        return BatchTable(
            self.summaries.sparkSession, f"{self.folder}/windows", self.summaries.schema
        )


@dataclass(frozen=True)
class ClosedWindows:
    """An append-only table where each window is written once, when the watermark closes it."""

    summaries: DataFrame
    folder: str

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        output_df = self.summaries.withColumn("window_date", utc_date("window_start"))
        writer = (
            output_df.writeStream.format("parquet")
            .partitionBy("window_date")
            .option("path", self._path)
        )
        return start_windowed_query(
            self.summaries.sparkSession,
            writer,
            f"{self.folder}/progress",
            trigger,
            flush=True,
        )

    def read(self) -> DataFrame:
        """Return the windows closed so far."""
        return read_or_empty(
            self.summaries.sparkSession, self._path, self.summaries.schema
        )

    @property
    def _path(self) -> str:
        return f"{self.folder}/windows"
