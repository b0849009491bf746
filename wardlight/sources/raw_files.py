"""Readers and helpers for the raw landing folder, which holds JSON-lines files of readings at any depth."""

import logging
import math
import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from datetime import timedelta
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    try_url_decode,
    unix_micros,
    when,
)

from wardlight.functions.times import DAY, SECOND
from wardlight.operators.messages import with_reading_fields
from wardlight.settings import FILES_PER_TRIGGER
from wardlight.sources import folders
from wardlight.workspace import TASK_BYTES, session_settings

logger = logging.getLogger(__name__)

# Directory where the landing job stages files until they are complete.
STAGING_DIR = "_staging"
# A maxFileAge large enough that a stream never evicts entries from its seen-files map.
UNLIMITED_FILE_AGE = 36_500 * DAY

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Hidden metadata and temporary entries that writers create.
_INTERNAL_FILE_PATTERN = re.compile(
    rf"{STAGING_DIR}|_spark_metadata|_temporary|_SUCCESS|\.spark-staging-.*|\..*\.crc"
)
# Names that Spark would skip as hidden, parse as a URI or glob, or try to decompress. `restore_files` escapes them.
_ESCAPE_PREFIX = "~escaped~"
_UNSAFE_NAME_PATTERN = re.compile(
    rf"^[_.]|{_ESCAPE_PREFIX}|[%:*?\[\]{{}}\\]|\.(_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zstd?)$",
    re.I,
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every non-blank ``line`` under ``folder``, with its relative ``file_path``.

    Hidden entries (see `list_hidden_entries`) cannot be read and are logged as warnings. The result is coalesced
    by input size, because Spark would otherwise start one task for every 32 files, however small they are.
    """
    _warn_about_hidden_entries(spark, folder)
    with limit_listing_parallelism(spark):
        lines = _extract_lines(spark.read.options(**_TEXT_OPTIONS).text(folder), folder)
    num_partitions = math.ceil(folders.size(spark, folder) / TASK_BYTES)
    return lines.coalesce(
        max(num_partitions, 2 * spark.sparkContext.defaultParallelism)
    )


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return `read_lines` plus the ten parsed reading fields, which are all null if a line is not a JSON object."""
    return with_reading_fields(read_lines(spark, folder), "line")


def stream_raw(
    spark: SparkSession,
    folder: str,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
    remember: timedelta = UNLIMITED_FILE_AGE,
) -> DataFrame:
    """Stream the rows of `read_raw`, processing each file once, oldest first.

    ``files_per_trigger=None`` removes the per-batch limit. ``remember`` sets ``maxFileAge``: processed file names
    stay in memory until they are that much older than the newest file, and new files of that age are ignored. The
    landing job never backdates files, so a day or two is enough for its folder. For files from other producers,
    only the default is safe.
    """
    _warn_about_hidden_entries(spark, folder)
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFileAge=f"{remember // SECOND}s"
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return with_reading_fields(_extract_lines(reader.text(folder), folder), "line")


def read_processed_files(
    spark: SparkSession, checkpoint: str, folder: str
) -> DataFrame:
    """Return the relative ``file_path`` of each file under ``folder`` in the committed batches of ``checkpoint``."""
    committed_ids = [
        int(folders.name(commit))
        for commit in folders.matching(spark, f"{checkpoint}/commits/[0-9]*")
    ]
    source_log = spark.read.schema("path string, batchId long").json(
        [f"{checkpoint}/sources/0"] if committed_ids else []
    )
    prefix = f"{_uri_to_path(folders.to_uri(spark, folder))}/"
    in_folder = _percent_decode(
        regexp_replace("path", "^[^/]*+(?://[^/]*+)?", "")
    ).startswith(prefix)
    return source_log.filter(
        (col("batchId") <= max(committed_ids, default=-1)) & in_folder
    ).select(_relative_path("path", folders.to_uri(spark, folder)).alias("file_path"))


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the files and folders that Spark skips for a leading ``_`` or ``.``, excluding writer-internal ones."""
    if root := folders.mounted(spark, folder):
        entries = folders.walk(root, enter=lambda name: name[0] not in "_.")
        hidden_paths = sorted(
            f"file:{entry.path}" for entry in entries if entry.name[0] in "_."
        )
    else:
        hidden_paths, level_glob = [], re.sub(
            r"[*?\[\]{}\\]", r"\\\g<0>", folder.rstrip("/")
        )
        while folders.has_glob_match(spark, level_glob):
            hidden_paths += folders.matching(spark, f"{level_glob}/[_.]*")
            level_glob += "/[^_.]*"
    return [
        path
        for path in hidden_paths
        if not _INTERNAL_FILE_PATTERN.fullmatch(folders.name(path))
    ]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits file listing to two tasks per core, unless the session sets a limit.

    Spark would otherwise start one task per file, and a stream would do so in every micro-batch.
    """
    parallelism = spark.conf.get(
        _LISTING_PARALLELISM_CONF, str(2 * spark.sparkContext.defaultParallelism)
    )
    return session_settings(spark, {_LISTING_PARALLELISM_CONF: parallelism})


def restore_files(files: DataFrame, folder: str) -> int:
    """Write rows of ``file_path``, ``landed_at`` and ``content`` back out as files, and return the file count.

    Tasks write in parallel, and task retries are idempotent. Names that Spark could not read are escaped, and the
    readers in this module report the original names. On a mounted file system, each file's modification time is
    set to ``landed_at``. Other stores keep the write time.
    """
    spark = files.sparkSession
    folders.create(spark, folder)
    folder_uri = folders.to_uri(spark, folder)
    is_mounted = folder_uri.startswith("file:")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = folders.resolve_arrow_filesystem(folder_uri)
        for batch in batches:
            for file in batch.to_pylist():
                path_parts = file["file_path"].split("/")
                if ".." in path_parts:
                    raise ValueError(
                        f"file path leaves the folder: {file['file_path']}"
                    )
                path = "/".join([root, *map(_escape_file_name, path_parts)])
                filesystem.create_dir(posixpath.dirname(path))
                with filesystem.open_output_stream(path, compression=None) as output:
                    output.write(file["content"].encode())
                if is_mounted:
                    os.utime(path, ns=(file["modified"] * 1000,) * 2)
            yield pa.record_batch({"files": [batch.num_rows]})

    files_with_mtime = files.select(
        "file_path", unix_micros("landed_at").alias("modified"), "content"
    )
    return (
        files_with_mtime.mapInArrow(write_files, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def _warn_about_hidden_entries(spark: SparkSession, folder: str) -> None:
    for path in list_hidden_entries(spark, folder):
        logger.warning("%s is not read, since its name starts with _ or a dot", path)


def _escape_file_name(name: str) -> str:
    return (
        _ESCAPE_PREFIX + quote(name).replace(".", "%2E").replace("~", "%7E")
        if _UNSAFE_NAME_PATTERN.search(name)
        else name
    )


def _extract_lines(text_df: DataFrame, folder: str) -> DataFrame:
    return text_df.filter(col("value").rlike(r"(?U)\S")).select(
        _relative_path(
            "_metadata.file_path", folders.to_uri(text_df.sparkSession, folder)
        ).alias("file_path"),
        rtrim("value", lit("\r")).alias("line"),
    )


def _relative_path(uri_column: str, folder_uri: str) -> Column:
    """Convert the file URI in ``uri_column`` to an unescaped path relative to ``folder_uri``."""
    depth = _uri_to_path(folder_uri).count("/")
    encoded = regexp_extract(
        uri_column, rf"^[^/]*+(?://[^/]*+)?(?:/[^/]++){{{depth}}}/(.*)", 1
    )
    path = when(col(uri_column).contains("%"), _percent_decode(encoded)).otherwise(
        encoded
    )
    unescaped = _percent_decode(replace(path, lit(_ESCAPE_PREFIX)))
    return coalesce(when(col(uri_column).contains(_ESCAPE_PREFIX), unescaped), path)


def _uri_to_path(uri: str) -> str:
    return unquote(urlsplit(uri).path).rstrip("/")


def _percent_decode(text: Column) -> Column:
    """Decode a URI path component, or return null if it is malformed. In a path, ``+`` is literal, not a space."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))
