"""The bedside board: every patient's most recent value of each vital."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from wardlight.operators.keyed import first_per_key
from wardlight.schema import VITALS, build_schema
from wardlight.sources.parquet import read_or_empty, replace_partitions
from wardlight.streaming.queries import Trigger, start_query

_BOARD_SCHEMA = build_schema(
    patient_id=StringType(),
    **dict.fromkeys(VITALS, DoubleType()),
    last_event_time=TimestampType(),
    reading_count=LongType(),
)


def get_latest_vitals(readings: DataFrame) -> DataFrame:
    """Return each patient's latest non-null value of each vital by event time, breaking ties by the largest value."""
    return readings.groupBy("patient_id").agg(
        *(
            expr(
                f"max(if({vital} IS NULL, NULL, struct(event_time, {vital}))).{vital} AS {vital}"
            )
            for vital in VITALS
        ),
        F.max("event_time").alias("last_event_time"),
        count("*").alias("reading_count"),
    )


@dataclass(frozen=True)
class BedsideBoard:
    """Maintains a table of `get_latest_vitals` over a stream of usable readings, without dropping late data.

    The state is one small row per patient. Each batch writes only the updated patients, and readers select each
    patient's row with the highest ``reading_count``. Every ``cycle`` batches, a full snapshot is written to one of
    two alternating partitions, and later batches reuse the previous cycle's change partitions. This bounds the table
    size without ever overwriting the only copy of a row. ``cycle`` must not change during the table's lifetime.
    """

    readings: DataFrame
    folder: str
    cycle: int = 120

    def start(self, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the job."""
        writer = (
            get_latest_vitals(self.readings)
            .writeStream.outputMode("update")
            .foreachBatch(self._merge)
        )
        return start_query(
            self.readings.sparkSession, writer, f"{self.folder}/progress", trigger
        )

    def read(self) -> DataFrame:
        """Return the latest row for each patient."""
        versions = read_or_empty(self.readings.sparkSession, self._path, _BOARD_SCHEMA)
        return first_per_key(versions, ["patient_id"], [desc("reading_count")])

    def _merge(self, updates: DataFrame, batch_id: int) -> None:
        cycle_index, slot = divmod(batch_id, self.cycle)
        replace_partitions(
            updates.withColumn("part", lit(f"changes-{slot}")), self._path, "part"
        )
        if slot == self.cycle - 1:
            replace_partitions(
                self.read().withColumn("part", lit(f"whole-{cycle_index % 2}")),
                self._path,
                "part",
            )

    @property
    def _path(self) -> str:
        return f"{self.folder}/board"
