"""Replay recorded input through a streaming job, one partition at a time.

Which records a stream drops as late depends on its micro-batch boundaries, so an accurate replay must control them.
The input is written once, partitioned, and each partition is then moved into the job's source directory.
A stream lists that directory for every batch, so processed partitions are archived. The most recent one
stays in place, and a restarted job must skip it.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, get, lit
from pyspark.sql.streaming import StreamingQuery

from wardlight.sources import folders
from wardlight.sources.raw_files import (
    limit_listing_parallelism,
    restore_files,
    stream_raw,
)
from wardlight.streaming.queries import Trigger, await_all
from wardlight.workspace import (
    scale_shuffle_partitions,
    limit_partition_size,
    new_scratch_path,
    session_settings,
)

# Number of batches between compactions of the file source log, each of which rewrites the entire log.
_LOG_COMPACT_INTERVAL_CONF = "spark.sql.streaming.fileSource.log.compactInterval"
# Keep row groups small: a task reads whole row groups, and a partition may have very few files.
_ROW_GROUP_BYTES = 2 * 2**20
_PARTITIONED_WRITE_SETTINGS = {
    # A task sorts by partition only if it writes more partitions than this. Each open file buffers one row group.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


class Replay:
    """Feeds partitions of recorded input to a stream in name order. A run archives them in ``played``."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        base_dir = new_scratch_path(spark, "replay")
        self._waiting = f"{base_dir}/waiting"
        self.inbox = f"{base_dir}/inbox"
        self.played = f"{base_dir}/played"
        self._released: deque[str] = deque()
        self._largest_part = 0
        folders.create(spark, self.inbox)
        folders.create(spark, self.played)

    def stream_rows(self, df: DataFrame, partition_col: Column) -> DataFrame:
        """Stage ``df`` partitioned by ``partition_col`` and return the stream that will receive its rows."""
        writer = df.withColumn("part", partition_col).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        with limit_partition_size(self._spark), session_settings(
            self._spark, _PARTITIONED_WRITE_SETTINGS
        ):
            writer.partitionBy("part").parquet(self._waiting)
        partition_sizes = (
            folders.size(self._spark, f"{self._waiting}/part={name}")
            for name in self._parts
        )
        self._largest_part = max(partition_sizes, default=0)
        return self._spark.readStream.schema(df.schema).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def stream_files(self, files_df: DataFrame, partition_col: Column) -> DataFrame:
        """Stage a table of raw files by ``partition_col`` and return the stream that will receive their readings."""
        file_path = concat(lit("part="), partition_col, lit("/"), "file_path")
        restore_files(files_df.withColumn("file_path", file_path), self._waiting)
        readings_df = stream_raw(self._spark, self.inbox, files_per_trigger=None)
        return readings_df.withColumn(
            "file_path", expr("substr(file_path, instr(file_path, '/') + 1)")
        )

    def release_next(self) -> str | None:
        """Move the next partition into the source directory and return its name, or ``None`` if none remain.

        The stream must have committed all partitions but the latest, and must not list files during this call.
        """
        if not self._parts:
            return None
        self._set_aside(leave=1)
        partition = self._parts.popleft()
        folders.move(
            self._spark,
            f"{self._waiting}/part={partition}",
            f"{self.inbox}/{partition}",
        )
        self._released.append(partition)
        return partition

    @contextmanager
    def sized_tasks(self) -> Iterator[None]:
        """Bound task size for streams started in this context, so larger partitions use more tasks."""
        with limit_listing_parallelism(self._spark), limit_partition_size(self._spark):
            with scale_shuffle_partitions(self._spark, self._largest_part):
                yield

    def run(self, start_query: Callable[[Trigger], StreamingQuery]) -> Column:
        """Run the query once per partition and return a column that maps ``batch_id`` to the partition name."""
        partition_by_batch = {}
        while partition := self.release_next():
            with self.sized_tasks():
                query = start_query(None)
                await_all(query)
            partition_by_batch |= {
                progress["batchId"]: partition for progress in query.recentProgress
            }
        self._set_aside(leave=0)
        names = [
            partition_by_batch.get(batch_id)
            for batch_id in range(max(partition_by_batch, default=0) + 1)
        ]
        return get(lit(names), col("batch_id").cast("int"))

    def run_backlog(
        self,
        start_query: Callable[[Trigger, Callable[[], None]], StreamingQuery],
        max_runs: int = 8,
    ) -> None:
        """Replay all pending partitions, one per batch, starting the query at most ``max_runs`` times.

        The query must invoke the callback passed to ``start_query`` at the end of each batch. Spark reads the entire
        file source log on every restart and compaction, so neither may happen more often as the backlog grows.
        """
        partitions_per_run = math.ceil(len(self._parts) / max_runs)

        def release_unless_run_complete() -> None:
            if len(self._parts) % partitions_per_run:
                self.release_next()

        compaction_conf = {
            _LOG_COMPACT_INTERVAL_CONF: str(
                max(
                    partitions_per_run,
                    int(self._spark.conf.get(_LOG_COMPACT_INTERVAL_CONF)),
                )
            )
        }
        with limit_listing_parallelism(self._spark), limit_partition_size(
            self._spark
        ), session_settings(self._spark, compaction_conf):
            while self.release_next():
                query = start_query(timedelta(0), release_unless_run_complete)
                try:
                    query.processAllAvailable()
                finally:
                    query.stop()
        self._set_aside(leave=0)

    @cached_property
    def _parts(self) -> deque[str]:
        return deque(
            path.rpartition("=")[2]
            for path in folders.matching(self._spark, f"{self._waiting}/part=*")
        )

    def _set_aside(self, leave: int) -> None:
        while len(self._released) > leave:
            partition = self._released.popleft()
            folders.move(
                self._spark, f"{self.inbox}/{partition}", f"{self.played}/{partition}"
            )
