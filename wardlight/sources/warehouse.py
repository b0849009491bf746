"""Incremental loads into an external warehouse through any Spark data source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    lit,
    struct,
    to_json,
    xxhash64,
)

from wardlight.operators.keyed import first_per_key, null_safe_join
from wardlight.workspace import scratch

_CONF_PREFIX = "spark.wardlight.warehouse."


@dataclass(frozen=True)
class Warehouse:
    """A target table, defined by a data source such as ``jdbc`` and its options, which may contain credentials.

    Access control is left to the warehouse. ``writers`` limits the number of concurrent connections.
    """

    source: str
    options: Mapping[str, str] = field(repr=False)
    writers: int | None = None

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Warehouse | None":
        """The target that ``spark.wardlight.warehouse.source``, ``.writers`` and ``.<option>`` name, if any."""
        options = {
            name.removeprefix(_CONF_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(_CONF_PREFIX)
        }
        if not options:
            return None
        source = options.pop("source", "parquet")
        writers = options.pop("writers", None)
        return cls(source, options, int(writers) if writers else None)

    def load(
        self, rows: DataFrame, key: Sequence[str], load_id: int | None = None
    ) -> DataFrame:
        """Sync the `current` records to ``rows``, verify the load, and return the records as stored.

        The target is append-only. A load appends new and changed records, plus an ``is_withdrawn`` tombstone for
        each deleted record, so loads are idempotent and retrying completes an interrupted one. ``load_id`` must
        increase with each load, and defaults to the highest stored ID plus one.
        """
        with scratch(rows.sparkSession) as materialize:
            snapshot = materialize(
                rows.withColumns(
                    {"record_hash": _record_hash(rows), "is_withdrawn": lit(False)}
                )
            )
            # An empty append creates the table if it does not exist.
            self._append(snapshot.withColumn("load_id", lit(0).cast("long")).limit(0))
            stored = self._read(rows.sparkSession)
            if load_id is None:
                load_id = (stored.agg(F.max("load_id")).first()[0] or 0) + 1
            changes = materialize(
                self._changes(snapshot, key).withColumn(
                    "load_id", lit(load_id).cast("long")
                )
            )
            if not null_safe_join(
                changes, stored.filter(col("load_id") >= load_id), key, "left_semi"
            ).isEmpty():
                raise ValueError(
                    f"load {load_id} would change records that are as new or newer; give it a higher id"
                )
            self._append(changes)
            if missing_count := self._changes(snapshot, key).count():
                raise RuntimeError(
                    f"{missing_count} records of load {load_id} did not reach the warehouse"
                )
        return self.current(rows.sparkSession, key).select(*rows.columns, "load_id")

    def current(self, spark: SparkSession, key: Sequence[str]) -> DataFrame:
        """Return the latest version of each record, excluding soft-deleted records."""
        return first_per_key(self._read(spark), key, [desc("load_id")]).filter(
            ~col("is_withdrawn")
        )

    def _changes(self, snapshot: DataFrame, key: Sequence[str]) -> DataFrame:
        current = self.current(snapshot.sparkSession, key).select(*snapshot.columns)
        tombstones = null_safe_join(
            current, snapshot.select(*key), key, "left_anti"
        ).withColumn("is_withdrawn", lit(True))
        return null_safe_join(
            snapshot, current, [*key, "record_hash"], "left_anti"
        ).unionByName(tombstones)

    def _read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.source).options(**self.options).load()

    def _append(self, rows: DataFrame) -> None:
        output = rows.repartition(self.writers) if self.writers else rows
        output.write.format(self.source).options(**self.options).mode("append").save()


def _record_hash(rows: DataFrame) -> Column:
    """Hash each record for change detection. Doubles are rounded, as the last digits of a mean vary between runs."""
    values = (
        format_string("%.11e", name).alias(name) if dtype == "double" else name
        for name, dtype in rows.dtypes
    )
    return xxhash64(to_json(struct(*values)))
