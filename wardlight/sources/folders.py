"""File system operations that DataFrame readers and writers do not provide.

Functions that take a session use the Hadoop FileSystem API, so they support any storage Spark does. Python
tasks have no JVM access; they open the same directory with `resolve_arrow_filesystem`.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parents. The file appears atomically, so it can serve as a commit marker."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. The library never deletes anything but these directories."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._storage, self._location = _resolve_hadoop_path(spark, self.path)
        self._storage.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._storage.delete(self._location, True)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()


def name(path: str) -> str:
    """Return the last component of ``path``."""
    return path.rpartition("/")[2]


def mounted(spark: SparkSession, folder: str) -> str | None:
    """Return the local path of ``folder``, or ``None`` if it is not a directory on a mounted file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    uri = fs.makeQualified(hadoop_path).toUri()
    return (
        uri.getPath()
        if uri.getScheme() == "file" and os.path.isdir(uri.getPath())
        else None
    )


def walk(
    folder: str, enter: Callable[[str], bool] = lambda name: True
) -> Iterator[os.DirEntry]:
    """Yield the entries under a `mounted` directory, recursing into subdirectories whose name satisfies ``enter``.

    Listing through Hadoop would stat each file several times. As in Hadoop, checksum files are skipped.
    """
    with os.scandir(folder) as entries:
        for entry in entries:
            if not (entry.name.startswith(".") and entry.name.endswith(".crc")):
                yield entry
                if entry.is_dir() and enter(entry.name):
                    yield from walk(entry.path, enter)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    if local_path := mounted(spark, folder):
        return sum(
            entry.stat().st_size for entry in walk(local_path) if entry.is_file()
        )
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. ``target`` must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified, percent-encoded URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def resolve_arrow_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI produced by `to_uri`."""
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", folder_uri))
