"""Write lines of text to a large number of small files.

On a mounted file system, Hadoop adds a checksum file for every file, sets permissions on both (spawning a process
if the native library is missing), and has the driver rename them one by one. For 100-line files this overhead
dominates. On such file systems, tasks instead write files directly and commit a whole directory with one rename.
"""

import sys
import uuid
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, nvl

from wardlight.sources import folders

# Spark's partition name for null values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_lines(
    lines: DataFrame, output_dir: str, date_column: str, lines_per_file: int
) -> None:
    """Write each ``line`` under ``<output_dir>/<date_column>=<date>``. A ``lines_per_file`` of 0 means no limit.

    Empty input writes no files. The directory must be new, and is complete only when the call returns.
    """
    spark = lines.sparkSession
    output_uri = folders.to_uri(spark, output_dir)
    if not output_uri.startswith("file:"):
        writer = lines.select("line", date_column).write.option(
            "maxRecordsPerFile", lines_per_file
        )
        writer.partitionBy(date_column).text(output_dir)
        return

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = Path(folders.resolve_arrow_filesystem(output_uri)[1])
        partition_id = TaskContext.get().partitionId()
        _write_partition(
            batches,
            root,
            partition_id,
            lines_per_file if lines_per_file > 0 else sys.maxsize,
        )
        yield from ()

    folders.create(spark, output_dir)
    encoded_lines = lines.select(
        concat(
            lit(f"{date_column}="),
            nvl(col(date_column).cast("string"), lit(_HIVE_DEFAULT_PARTITION)),
        ).alias("date"),
        concat("line", lit("\n")).cast("binary").alias("line"),
    )
    encoded_lines.mapInArrow(write_batches, "nothing long").collect()


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    root: Path,
    partition_id: int,
    lines_per_file: int,
) -> None:
    """Write to a staging directory, then commit each date by rename. The first task attempt to commit a date wins."""
    attempt_id = uuid.uuid4().hex
    line_counts = Counter()
    staging_dir = root / "_temporary" / attempt_id
    for batch in batches:
        for date in batch["date"].unique().to_pylist():
            (staging_dir / date).mkdir(parents=True, exist_ok=True)
            lines = batch["line"].filter(pc.equal(batch["date"], date))
            while len(lines):
                file_index, lines_in_file = divmod(line_counts[date], lines_per_file)
                chunk_size = min(lines_per_file - lines_in_file, len(lines))
                with open(
                    staging_dir / date / f"part-{file_index:06d}-{attempt_id}.txt", "ab"
                ) as file:
                    file.write(b"".join(lines[:chunk_size].to_pylist()))
                line_counts[date] += chunk_size
                lines = lines[chunk_size:]
    for date in line_counts:
        target_dir = root / date / f"task-{partition_id:05d}"
        target_dir.parent.mkdir(exist_ok=True)
        try:
            (staging_dir / date).rename(target_dir)
        except OSError:
            if not target_dir.exists():
                raise
