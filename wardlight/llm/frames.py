"""Helpers for building row keys and collision-free column names for arbitrary DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Return a sortable composite key that identifies rows even if ids are null or duplicated.

    Keys sort by id (nulls last), then by content hash. Rows with the same id and content share a key.
    """
    row_id = col(id_column).cast("long")
    return struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        xxhash64(content_column).alias("version"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
