"""Retention for the raw folder: archives old partitions so that streaming file listing stays fast."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import DateType, StringType

from wardlight.schema import build_schema
from wardlight.sources import folders
from wardlight.sources.parquet import (
    compute_checksum,
    checksum_aggregates,
    read_or_empty,
    replace_partitions,
)
from wardlight.sources.raw_files import (
    list_hidden_entries,
    read_lines,
    read_processed_files,
)

logger = logging.getLogger(__name__)

_LINE_SCHEMA = build_schema(file_path=StringType(), line=StringType())


@dataclass(frozen=True)
class RawFileRetention:
    """Archives the raw folder's date partitions once they are ``keep_days`` old.

    Their lines are copied to a Parquet archive in ``<folder>/lines``. Once the checksum is verified, the original
    files are moved to ``<folder>/originals`` on the same file system; nothing is deleted. ``followers`` lists the
    checkpoint locations of downstream streams. A partition is skipped until each has processed all of its files.
    """

    spark: SparkSession
    folder: str
    keep_days: int
    followers: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.keep_days < 1:
            raise ValueError("keep_days must be at least 1")

    def retire(self, raw_folder: str, today: date) -> None:
        """Archive the partitions that have expired as of ``today``. Retrying completes an interrupted call."""
        for partition_dir in folders.matching(
            self.spark, f"{raw_folder}/received_date=????-??-??"
        ):
            if (
                today - date.fromisoformat(partition_dir.rpartition("=")[2])
            ).days >= self.keep_days:
                self._retire_folder(partition_dir)

    def lines(self) -> DataFrame:
        """Return every archived ``line``, with its ``received_date`` and original ``file_path`` in the raw folder."""
        return read_or_empty(
            self.spark,
            f"{self.folder}/lines",
            build_schema(_LINE_SCHEMA, received_date=DateType()),
        )

    def _retire_folder(self, partition_dir: str) -> None:
        if not (entries := folders.matching(self.spark, f"{partition_dir}/*")):
            return
        lines, partition_name = read_lines(self.spark, partition_dir), folders.name(
            partition_dir
        )
        if list_hidden_entries(self.spark, partition_dir) or not all(
            self._is_done(checkpoint, partition_dir, lines)
            for checkpoint in self.followers
        ):
            logger.warning(
                "%s is due to be retired, but holds files that have not been read",
                partition_dir,
            )
            return
        # A date partition recreated by late data starts with a different batch, so it gets its own archive partition.
        first_batch = folders.name(entries[0])
        lines = lines.withColumn(
            "file_path", concat(lit(f"{partition_name}/"), "file_path")
        )
        archive_path = f"{self.folder}/lines/{partition_name}"
        source_metrics = Observation()
        # Opening many small files dominates the cost, so copy and checksum the lines in a single pass.
        observed = lines.observe(source_metrics, *checksum_aggregates(lines))
        replace_partitions(
            observed.withColumn("portion", lit(first_batch)), archive_path, "portion"
        )
        archived = read_or_empty(
            self.spark, archive_path, build_schema(_LINE_SCHEMA, portion=StringType())
        )
        if compute_checksum(
            archived.filter(col("portion") == first_batch).drop("portion")
        ) != tuple(source_metrics.get.values()):
            raise RuntimeError(
                f"the archive does not hold all lines of {partition_dir}, which stays where it is"
            )
        folders.move(
            self.spark,
            partition_dir,
            f"{self.folder}/originals/{partition_name}/{first_batch}",
        )

    def _is_done(self, checkpoint: str, partition_dir: str, lines: DataFrame) -> bool:
        files = lines.select("file_path").distinct()
        return files.join(
            read_processed_files(self.spark, checkpoint, partition_dir),
            "file_path",
            "left_anti",
        ).isEmpty()
