"""Durable ingestion of queue messages into the raw landing folder as JSON-lines files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardlight.functions import json_text
from wardlight.functions.times import utc_date
from wardlight.settings import RECORDS_PER_FILE
from wardlight.sources import folders
from wardlight.sources.line_files import write_lines
from wardlight.sources.parquet import BatchTable
from wardlight.sources.raw_files import STAGING_DIR, read_lines
from wardlight.sources.retirement import RawFileRetention
from wardlight.sources.tables import SCHEMAS
from wardlight.streaming.queries import Trigger, start_query
from wardlight.workspace import caching


@dataclass(frozen=True)
class LandingWriter:
    """Writes each valid JSON body as one line under ``raw_folder``, partitioned by date, and quarantines the rest.

    There is no other validation or deduplication: unknown fields are kept, and redeliveries are written again. Each
    batch is read and classified once. Its files are staged and then moved into place, and a replayed batch moves
    only the remaining files, so a stream on the raw folder sees every delivery exactly once. This requires a file
    system with atomic directory renames. ``folder`` holds the quarantine table and the checkpoint. If set, the
    ``retirement`` retention policy is applied after each batch.
    """

    spark: SparkSession
    raw_folder: str
    folder: str
    records_per_file: int = RECORDS_PER_FILE
    retirement: RawFileRetention | None = None

    def start(self, messages: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume ingesting a stream of queue messages. Use `to_queue_schema` to adapt other sources."""
        folders.create(self.spark, self.raw_folder)
        return start_query(
            self.spark,
            messages.writeStream.foreachBatch(self._land),
            self._progress,
            trigger,
        )

    def lines(self) -> DataFrame:
        """Return the lines in the raw folder."""
        return read_lines(self.spark, self.raw_folder)

    def quarantined(self) -> DataFrame:
        """Return the messages quarantined so far, with all their columns."""
        return self._quarantine.read().drop("batch_id")

    @property
    def _quarantine(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/quarantine", SCHEMAS["queue_messages"]
        )

    @property
    def _progress(self) -> str:
        return f"{self.folder}/progress"

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        # Once both outputs are complete, a marker here records the name of the batch's staging folder.
        marker_dir = f"{self._progress}/staged/{batch_id}"
        with caching() as cache:
            classified = cache(
                batch.withColumn("is_json", json_text.is_json(col("body")))
            )
            if existing_markers := folders.matching(self.spark, f"{marker_dir}/*"):
                self._move_into_place(folders.name(existing_markers[0]), batch_id)
            else:
                staging = folders.ManagedFolder(
                    self.spark, f"{self.raw_folder}/{STAGING_DIR}"
                )
                self._write_lines(classified.filter("is_json"), f"{staging.path}/lines")
                self._quarantine.write(classified.filter("NOT is_json"), batch_id)
                folders.mark(self.spark, f"{marker_dir}/{folders.name(staging.path)}")
                self._move_into_place(folders.name(staging.path), batch_id)
                staging.remove()
            if self.retirement and (
                latest_date := classified.agg(utc_date(F.max("received_at"))).first()[0]
            ):
                self.retirement.retire(self.raw_folder, today=latest_date)

    def _write_lines(self, messages: DataFrame, folder: str) -> None:
        line = json_text.to_single_line(col("body")).alias("line")
        received_date = utc_date("received_at").alias("received_date")
        write_lines(
            messages.select(line, received_date),
            folder,
            "received_date",
            self.records_per_file,
        )

    def _move_into_place(self, staging_name: str, batch_id: int) -> None:
        for partition_dir in folders.matching(
            self.spark,
            f"{self.raw_folder}/{STAGING_DIR}/{staging_name}/lines/received_date=*",
        ):
            folders.move(
                self.spark,
                partition_dir,
                f"{self.raw_folder}/{folders.name(partition_dir)}/batch-{batch_id:010d}-{staging_name}",
            )
