"""Compaction of small raw files into a typed Parquet archive."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, nullif, when
from pyspark.sql.types import DateType, StringType, TimestampType

from wardlight.functions.times import utc_date
from wardlight.operators.readings import is_valid, with_event_time
from wardlight.schema import READING_SCHEMA, build_schema
from wardlight.sources import folders
from wardlight.sources.parquet import read_or_empty, replace_partitions
from wardlight.sources.raw_files import read_raw

_ARCHIVE_SCHEMA = build_schema(
    READING_SCHEMA,
    event_time=TimestampType(),
    file_path=StringType(),
    line=StringType(),
    section=StringType(),
    event_date=DateType(),
    source=StringType(),
)


@dataclass(frozen=True)
class Archive:
    """Valid readings by event date in ``section=readings``, and all other lines in ``section=quarantine``.

    Both sections come from one pass over the raw files and one write, so every line is in exactly one.
    """

    spark: SparkSession
    path: str

    def compact(self, raw_dir: str) -> None:
        """Archive an entire raw directory. Rerunning overwrites only the partitions from that directory."""
        digest = hashlib.sha256(
            folders.to_uri(self.spark, raw_dir).encode()
        ).hexdigest()
        archive_columns = {
            "source": lit(f"raw-{digest[:16]}"),
            "section": when(is_valid(), "readings").otherwise("quarantine"),
            "event_date": when(is_valid(), utc_date("event_time")),
            "line": when(~is_valid(), col("line")),
        }
        lines = (
            with_event_time(read_raw(self.spark, raw_dir))
            .withColumns(archive_columns)
            .select(*_ARCHIVE_SCHEMA.names)
        )
        # Rebalancing coalesces each date into a few files and splits dates that are too large for one task.
        replace_partitions(
            lines.hint("rebalance", "event_date"),
            self.path,
            "section",
            "event_date",
            "source",
        )

    def readings(self) -> DataFrame:
        """Return the archived readings, uncleaned, with their source file paths."""
        return self._stored().filter("section = 'readings'").drop("section", "line")

    def quarantined(self) -> DataFrame:
        """Return the raw text and source file of every line that is not a valid reading."""
        return (
            self._stored()
            .filter("section = 'quarantine'")
            .select("source", "file_path", "line")
        )

    def inventory(self) -> DataFrame:
        """Return line, file and patient counts and the time range per event date (null for quarantined lines)."""
        lines = self.readings().unionByName(
            self.quarantined(), allowMissingColumns=True
        )
        return lines.groupBy("event_date").agg(
            count("*").alias("line_count"),
            count_distinct("source", "file_path").alias("file_count"),
            nullif(count_distinct("patient_id"), lit(0)).alias("patient_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, _ARCHIVE_SCHEMA)
