"""Sessionize readings into periods of continuous monitoring per patient and device."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, session_window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from wardlight.functions.times import MINUTE, interval, shift_time
from wardlight.operators.windows import STATE_TIME_OFFSET, with_shifted_watermark
from wardlight.schema import build_schema
from wardlight.settings import SLIDING
from wardlight.sources import folders
from wardlight.sources.parquet import read_or_empty
from wardlight.streaming.queries import Trigger, start_query

_SESSION_SCHEMA = build_schema(
    patient_id=StringType(),
    device_id=StringType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    reading_count=LongType(),
)


@dataclass(frozen=True)
class WearSessions:
    """Sessionizes a stream of valid readings; inactivity longer than ``gap`` starts a new session.

    A session is appended to a table once the watermark has passed it. Until then it exists only in the
    checkpoint, where `read` loads it from, so the state holds only the devices being worn. Each task sorts
    all of its input readings, so prefer processing a backlog of files within `limit_partition_size`.
    """

    readings: DataFrame
    folder: str
    gap: timedelta = 5 * MINUTE
    watermark_delay: timedelta = SLIDING.watermark_delay

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        closed_df = (
            with_shifted_watermark(self.readings, self.watermark_delay)
            .groupBy(
                "patient_id",
                "device_id",
                session_window("event_time", interval(self.gap)),
            )
            .count()
        )
        writer = (
            self._described(closed_df)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/closed")
        )
        return start_query(
            self.readings.sparkSession,
            writer,
            f"{self.folder}/progress",
            trigger,
            flush=True,
        )

    def read(self, now: Column) -> DataFrame:
        """Return closed and open sessions; ``signal_lost`` flags those inactive for over ``gap`` as of ``now``."""
        spark = self.readings.sparkSession
        sessions_df = read_or_empty(spark, f"{self.folder}/closed", _SESSION_SCHEMA)
        if folders.matching(spark, f"{self.folder}/progress/commits/[0-9]*"):
            state_df = spark.read.format("statestore").load(f"{self.folder}/progress")
            sessions_df = sessions_df.unionByName(
                self._described(state_df.select("value.*"))
            )
        return sessions_df.withColumn(
            "signal_lost", shift_time("session_end", self.gap) < now
        )

    def _described(self, sessions_df: DataFrame) -> DataFrame:
        return sessions_df.select(
            "patient_id",
            "device_id",
            shift_time("session_window.start", -STATE_TIME_OFFSET).alias(
                "session_start"
            ),
            shift_time("session_window.end", -STATE_TIME_OFFSET - self.gap).alias(
                "session_end"
            ),
            col("count").alias("reading_count"),
        )
