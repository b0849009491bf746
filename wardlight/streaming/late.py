"""A side output for late readings that the watermark would otherwise drop silently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, TimestampType

from wardlight.functions.times import floor_time, shift_time
from wardlight.operators.lateness import count_expired_windows
from wardlight.schema import build_schema
from wardlight.settings import SLIDING, Windowing
from wardlight.sources.parquet import BatchTable
from wardlight.streaming.queries import Trigger, start_query


@dataclass(frozen=True)
class LateReadingsTable:
    """A side table of the valid readings in a stream that arrive too late for at least one of their windows.

    Spark does not expose the watermark inside a query, so each batch persists the maximum event time seen so far.
    A batch reads only the previous batch's value, so restarts and replays compute the same watermark.
    """

    readings: DataFrame
    folder: str
    windowing: Windowing = SLIDING

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the job."""
        writer = self.readings.writeStream.foreachBatch(self._capture)
        return start_query(
            self.readings.sparkSession, writer, f"{self.folder}/progress", trigger
        )

    def read(self) -> DataFrame:
        """Return the late readings with all their fields, the ``windows_lost`` count and ``closed_through`` cutoff."""
        return self._late.read()

    def _capture(self, batch: DataFrame, batch_id: int) -> None:
        previous_row = self._newest.read_batch(batch_id - 1).first()
        previous_max_micros = lit(previous_row and previous_row.micros).cast("long")
        watermark = shift_time(
            timestamp_micros(previous_max_micros), -self.windowing.watermark_delay
        )
        batch_metrics = Observation()
        with_lateness = batch.observe(
            batch_metrics, F.max(unix_micros("event_time")).alias("micros")
        ).withColumns(
            {
                "closed_through": floor_time(watermark, self.windowing.slide),
                "windows_lost": count_expired_windows(watermark, self.windowing).cast(
                    "int"
                ),
            }
        )
        self._late.write(with_lateness.filter("windows_lost > 0"), batch_id)
        max_micros = greatest(previous_max_micros, lit(batch_metrics.get["micros"]))
        self._newest.write(
            batch.sparkSession.range(0, 1, numPartitions=1).select(
                max_micros.alias("micros")
            ),
            batch_id,
        )

    @property
    def _late(self) -> BatchTable:
        schema = build_schema(
            self.readings.schema,
            closed_through=TimestampType(),
            windows_lost=IntegerType(),
        )
        return BatchTable(self.readings.sparkSession, f"{self.folder}/late", schema)

    @property
    def _newest(self) -> BatchTable:
        return BatchTable(
            self.readings.sparkSession,
            f"{self.folder}/newest",
            build_schema(micros=LongType()),
        )
