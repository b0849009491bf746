"""Joins and aggregations on nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, floor, lit, octet_length, when
from pyspark.sql.types import BinaryType, StringType

from wardlight.functions.values import all_of
from wardlight.workspace import Materializer, materialize

# Maximum table size, in bytes, for a broadcast join.
BROADCAST_THRESHOLD_BYTES = 32 * 2**20

# Resolution of each `exact_quantile` histogram relative to the first. The last is near the limit of double precision.
_REFINEMENT_FACTORS = (1.0, 2.0**16, 2.0**32)


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the key columns from ``left``."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_join_hint(
    df: DataFrame, threshold_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Apply the `choose_join_strategy` hint to the small side of a join, which must be flat and cheap to read."""
    return df.hint(choose_join_strategy(df, threshold_bytes))


def choose_join_strategy(
    df: DataFrame, threshold_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> str:
    """Estimate the size of a flat table and return the hint for joining it to a larger one.

    Tables up to ``threshold_bytes`` are broadcast, so the large side is not shuffled and its key skew is harmless.
    Otherwise both sides are shuffled, and adaptive query execution splits skewed partitions across tasks.
    """
    size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0]
    return "broadcast" if (size_bytes or 0) <= threshold_bytes else "merge"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the broadcast size, in bytes, of each row of a flat table."""
    lengths = [
        coalesce(octet_length(field.name), lit(0))
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    return sum(lengths, lit(16 * len(df.columns)))


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row according to ``order_by``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def exact_quantile(
    value_counts: DataFrame,
    key_cols: Sequence[str],
    probability: float,
    bucket_width: float,
    materializer: Materializer = materialize,
    rows_per_task: int = 1_000_000,
) -> DataFrame:
    """Compute the linearly interpolated ``quantile`` per key from a frequency table of ``value`` and ``count``.

    Spark's ``percentile`` collects all values for a key in one task. Instead, the first pass builds a histogram to
    find the one or two buckets containing the target ranks. Buckets with more than ``rows_per_task`` values are
    refined with a finer histogram. The final pass sorts only the distinct values in the target buckets.
    """
    target_rank = col("position")
    offset = col("before")
    bucket_offset = col("start")
    # Each range of a key's values is identified by its offset: the number of preceding values.
    range_key = [*key_cols, "before"]
    candidates = value_counts.withColumns(
        {"before": lit(0), "position": lit(None).cast("double")}
    )
    window_spec = Window.partitionBy(*range_key)
    for refinement in _REFINEMENT_FACTORS:
        bucketed_df = candidates.withColumn(
            "bucket", floor(col("value") / bucket_width * refinement)
        )
        target_buckets = materializer(
            bucketed_df.groupBy(*range_key, "position", "bucket")
            .agg(
                F.sum("count").alias("size"),
                (F.min("value") < F.max("value")).alias("varies"),
            )
            .withColumns(
                {
                    "start": offset
                    + F.sum("size").over(window_spec.orderBy("bucket"))
                    - col("size"),
                    "position": coalesce(
                        target_rank, probability * (F.sum("size").over(window_spec) - 1)
                    ),
                }
            )
            .filter(
                (bucket_offset <= ceil(target_rank))
                & (bucket_offset + col("size") > floor(target_rank))
            )
        )
        candidates = null_safe_join(
            bucketed_df.drop("position"),
            with_join_hint(target_buckets),
            [*range_key, "bucket"],
        ).select(
            *key_cols, bucket_offset.alias("before"), target_rank, "value", "count"
        )
        if target_buckets.filter(
            col("varies") & (col("size") > rows_per_task)
        ).isEmpty():
            break
    ranked_df = (
        candidates.groupBy(*range_key, "position", "value")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "through", offset + F.sum("count").over(window_spec.orderBy("value"))
        )
    )
    low = F.min(when(col("through") > floor(target_rank), col("value")))
    high = F.min(when(col("through") > ceil(target_rank), col("value")))
    weight = F.min(target_rank - floor(target_rank))
    return ranked_df.groupBy(*key_cols).agg(
        (low + (high - low) * weight).alias("quantile")
    )
