"""Spark session configuration, and storage for intermediate results that survives executor loss."""

import math
import re
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources import folders

# A function that caches or materializes a DataFrame that will be read several times.
Materializer = Callable[[DataFrame], DataFrame]

# Input size per task. Sorts and aggregations hold rows uncompressed, at up to twenty times their size in Parquet.
TASK_BYTES = 16 * 2**20
# Input size for a task that expands each input row into several rows.
SPREAD_BYTES = 3 * 2**20
# Estimated cost of opening a file, used when packing files into partitions.
_FILE_BYTES = 32 * 2**10

_JOB_DIR_KEY = "spark.wardlight.job.folder"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``. A streaming query copies them at startup and keeps them after exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_partition_size(
    spark: SparkSession, task_bytes: int | None = None
) -> AbstractContextManager[None]:
    """Limit file scan and shuffle partition sizes to `TASK_BYTES` for jobs run in this context.

    By default partitions grow with the input, up to eight times that. A lower ``task_bytes`` or session value wins.
    """
    max_bytes = min(task_bytes or TASK_BYTES, TASK_BYTES)
    limits = {
        "spark.sql.files.maxPartitionBytes": max_bytes,
        "spark.sql.files.openCostInBytes": _FILE_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": max_bytes,
    }
    effective_limits = {
        name: min(limit, _parse_size_bytes(spark.conf.get(name, str(limit))))
        for name, limit in limits.items()
    }
    return session_settings(
        spark, {name: str(size) for name, size in effective_limits.items()}
    )


def scale_shuffle_partitions(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Use at least one shuffle partition per `TASK_BYTES` of ``input_bytes`` in this context.

    A stream keeps the partition count from its first run, and has one state store per partition.
    """
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(input_bytes / TASK_BYTES)
    )
    return session_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def _parse_size_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ``rows`` by ``key`` into one partition per `SPREAD_BYTES` of its input files.

    Adaptive query execution (AQE) sizes partitions by compressed bytes and never exceeds the session's partition count.
    Small inputs, and inputs not backed by files, are still left to AQE.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(_get_input_size_bytes(rows) / SPREAD_BYTES)
    if num_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(*key)
    return rows.repartition(num_partitions, *key)


def _get_input_size_bytes(rows: DataFrame) -> int:
    """Return the total input file size of ``rows``. A directory with many files is measured whole, in one request."""
    files_by_dir = defaultdict(list)
    for file in map(unquote, rows.inputFiles()):
        files_by_dir[file.rpartition("/")[0]].append(file)
    paths = [
        path
        for directory, files in files_by_dir.items()
        for path in ([directory] if len(files) > 8 else files)
    ]
    return sum(folders.size(rows.sparkSession, path) for path in paths)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlight-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet under the checkpoint directory and read it back.

    Like ``checkpoint``, this truncates the lineage, but later reads benefit from column pruning. The files
    are kept until the enclosing `job_scope` exits, if there is one, since the caller's result reads them. Use `scratch`
    for intermediate steps that are only needed until a result is written.
    """
    spark = rows.sparkSession
    return _materialize_to_parquet(
        rows,
        f"{spark.conf.get(_JOB_DIR_KEY, None) or get_checkpoint_dir(spark)}/step-{uuid.uuid4().hex}",
    )


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything `materialize` wrote in this context. Results must be consumed or saved by then."""
    with folders.ManagedFolder(
        spark, get_checkpoint_dir(spark)
    ) as job_dir, session_settings(spark, {_JOB_DIR_KEY: job_dir}):
        yield


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` that writes to a temporary directory, which is deleted on exit."""
    with folders.ManagedFolder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        yield lambda df: _materialize_to_parquet(
            df, f"{scratch_dir}/{uuid.uuid4().hex}"
        )


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Add a no-op coalesce that breaks whole-stage codegen and drops the known sort order without moving data."""
    return rows.coalesce(2**31 - 1)


@contextmanager
def caching() -> Iterator[Materializer]:
    """Yield a function that caches DataFrames until exit. Meant for micro-batches, which should leave no files."""
    cached_dfs: list[DataFrame] = []

    def cache(rows: DataFrame) -> DataFrame:
        cached_dfs.append(rows.persist())
        return rows

    try:
        yield cache
    finally:
        for df in reversed(cached_dfs):
            df.unpersist()
