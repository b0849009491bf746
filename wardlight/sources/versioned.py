"""Copy-on-write tables with atomic merges, so an interrupted merge loses no data.

A merge writes a new version of each affected partition alongside the old one. A single commit marker then switches
readers to all new versions at once. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc_nulls_last, lit
from pyspark.sql.types import StructType

from wardlight.operators.keyed import (
    BROADCAST_THRESHOLD_BYTES,
    first_per_key,
    null_safe_join,
    estimate_row_bytes,
)
from wardlight.sources import folders
from wardlight.sources.parquet import create_empty_df
from wardlight.workspace import (
    limit_partition_size,
    session_settings,
    get_shuffle_partitions,
)

# Target number of rows for each merge task to sort.
ROWS_PER_TASK = 500_000
# A task's rows can be spread over this many partitions and still produce reasonably sized files.
_SMALL_PARTITION_COUNT = 8


@dataclass(frozen=True)
class VersionedTable:
    """A table with a unique ``key``, stored in ``<path>/<partition_column>=<value>/version=<name>``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_column: str

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable during later merges."""
        return self._rows(self._current().values())

    def merge(
        self, changes: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Pass the stored rows that share a key with ``changes`` to ``resolve``, and replace them with its result.

        ``changes`` is evaluated several times, so it should be cheap to read. In partitions whose changed keys are
        small enough to broadcast, unmatched rows are copied without a shuffle. Other affected partitions are passed
        in full to ``resolve``, which must preserve unchanged rows. Partitions without changes are not read.
        """
        current_paths = self._current()
        change_counts, key_bytes = self._measure(changes)
        affected_partitions = sorted(
            change_counts.keys() & current_paths.keys(), key=key_bytes.get
        )
        num_broadcast = sum(
            size <= BROADCAST_THRESHOLD_BYTES
            for size in accumulate(map(key_bytes.get, affected_partitions))
        )
        broadcast_partitions = affected_partitions[:num_broadcast]
        rebuild_partitions = affected_partitions[num_broadcast:]

        unchanged = matches = stored = self._rows(
            current_paths[name] for name in broadcast_partitions
        )
        if broadcast_partitions:
            changed_keys = broadcast(
                changes.filter(self._partition_name.isin(broadcast_partitions))
                .select(*self.key)
                .distinct()
            )
            unchanged, matches = (
                null_safe_join(stored, changed_keys, self.key, how)
                for how in ("left_anti", "left_semi")
            )
        sort_row_count = sum(change_counts.values())
        if rebuild_partitions:
            rebuild_rows = self._rows(
                current_paths[name] for name in rebuild_partitions
            )
            matches = matches.unionByName(rebuild_rows)
            sort_row_count = sort_row_count + rebuild_rows.count()
        resolved = resolve(matches).select(*self.schema.names)
        # A second shuffle only pays off if it avoids small files: when rows are few or spread over many partitions.
        if sort_row_count <= ROWS_PER_TASK or sum(
            change_counts.values()
        ) > _SMALL_PARTITION_COUNT * max(change_counts.values()):
            resolved = resolved.hint("rebalance", self.partition_column)

        version = f"v{len(self._committed()):09d}-{uuid.uuid4().hex[:12]}"
        rows = unchanged.unionByName(resolved).withColumn("version", lit(version))
        num_tasks = max(
            get_shuffle_partitions(self.spark),
            math.ceil(sort_row_count / ROWS_PER_TASK),
        )
        with limit_partition_size(self.spark), session_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(num_tasks)}
        ):
            rows.write.mode("append").partitionBy(
                self.partition_column, "version"
            ).parquet(self.path)
        folders.mark(self.spark, f"{self.path}/_commits/{version}")

    def superseded(self) -> list[str]:
        """List the version folders that are not in the current snapshot. Cleanup is left to the table's owner."""
        return sorted(set(self._version_folders()) - set(self._current().values()))

    @property
    def _partition_name(self) -> Column:
        return col(self.partition_column).cast("string")

    def _measure(self, changes: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
        """Return the number of changes and the estimated size of their keys in bytes, per affected partition."""
        aggregates = [
            count("*").alias("rows"),
            F.sum(estimate_row_bytes(changes.select(*self.key))).alias("bytes"),
        ]
        stats = (
            changes.groupBy(self.partition_column)
            .agg(*aggregates)
            .select(self._partition_name, "rows", "bytes")
        )
        stats = stats.collect()
        return {name: row_count for name, row_count, _ in stats}, {
            name: size for name, _, size in stats
        }

    def _current(self) -> dict[str, str]:
        """Map each partition to the folder of its latest committed version."""
        committed, current_paths = self._committed(), {}
        for folder in self._version_folders():
            partition, version = (
                unquote(part.partition("=")[2]) for part in folder.split("/")[-2:]
            )
            if version in committed:
                current_paths[partition] = folder
        return current_paths

    def _committed(self) -> set[str]:
        return set(
            map(folders.name, folders.matching(self.spark, f"{self.path}/_commits/v*"))
        )

    def _version_folders(self) -> list[str]:
        return folders.matching(
            self.spark, f"{self.path}/{self.partition_column}=*/version=*"
        )

    def _rows(self, paths: Iterable[str]) -> DataFrame:
        if not (paths := list(paths)):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the row with the highest ``precedence`` for each key.

    The result does not depend on arrival order, so changes can be replayed or merged out of order.
    ``partition_value`` must be determined by the key.
    """

    versions: VersionedTable
    precedence: Sequence[Column | str]
    partition_value: Column

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        return self.versions.read().drop(self.versions.partition_column)

    def upsert(self, changes: DataFrame) -> None:
        """Insert new keys and update existing ones. ``changes`` should be cheap to read."""
        table = self.versions
        order_by = [desc_nulls_last(column) for column in self.precedence]
        updates = changes.withColumn(
            table.partition_column, self.partition_value
        ).select(*table.schema.names)
        table.merge(
            updates,
            lambda matches: first_per_key(
                updates.unionByName(matches), table.key, order_by
            ),
        )
