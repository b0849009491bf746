"""Parquet table helpers, including idempotent writes that jobs can retry after a failure."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.types import LongType, StructType

from wardlight.schema import build_schema
from wardlight.sources import folders


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    if folders.exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def compute_checksum(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes, an order-independent checksum for verifying copies."""
    return tuple(df.agg(*checksum_aggregates(df)).first())


def checksum_aggregates(df: DataFrame) -> list[Column]:
    """Return the aggregates used by `compute_checksum`, which can also be observed while writing ``df``."""
    return [
        count("*").alias("rows"),
        F.sum(xxhash64(*df.columns).cast("decimal(28)")).alias("hashes"),
    ]


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new table and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return read_or_empty(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, committing once every task has succeeded."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


@dataclass(frozen=True)
class BatchTable:
    """A log table with one partition per micro-batch, so replaying a batch does not create duplicates."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch to its partition. An empty batch writes no data file."""
        batch_df = df.select(
            *self.schema.names, lit(batch_id).cast("long").alias("batch_id")
        )
        replace_partitions(batch_df, self.path, "batch_id")

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        return read_or_empty(
            self.spark, self.path, build_schema(self.schema, batch_id=LongType())
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing the other partitions."""
        return read_or_empty(
            self.spark, f"{self.path}/batch_id={batch_id}", self.schema
        )


def iter_partitions(df: DataFrame, partition_column: str) -> Iterator[DataFrame]:
    """Yield each partition of a stored table, in lexicographic order of partition value."""
    data_type = df.schema[partition_column].dataType
    for value in sorted(get_partition_values(df, partition_column)):
        yield df.filter(col(partition_column) == lit(value).cast(data_type))


def get_partition_values(df: DataFrame, partition_column: str) -> set[str]:
    """Collect the distinct partition values as strings, since Python dates cannot go beyond the year 9999."""
    values_df = (
        df.select(partition_column)
        .distinct()
        .select(col(partition_column).cast("string"))
    )
    return {value for (value,) in values_df.collect()}
