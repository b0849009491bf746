"""Pairwise search within buckets of any size, without materializing the pairs as rows.

An oversized bucket is split into blocks, and each pair of blocks forms a tile that one task searches in memory.
Tiles are first prefiltered on compact summaries. Only members of a candidate pair are then joined to their full data.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardlight.llm.tasks import map_groups
from wardlight.operators.keyed import with_join_hint
from wardlight.workspace import Materializer

# Pairs of row indices within a tile, sorted by the first index.
Pairs = tuple[np.ndarray, np.ndarray]

_TILE_KEY = ("bucket", "low_block", "high_block")


def assign_tiles(
    members: DataFrame, block_weight: int, materializer: Materializer
) -> DataFrame:
    """Replicate each member (``bucket``, ``node``, ``weight``, ``settled``) to every tile that it belongs to.

    Each pair in a bucket is compared in exactly one tile, except that pairs of ``settled`` members may be skipped.
    This keeps the cost linear for a large group whose members are already known to belong together.
    """
    is_settled = col("settled")
    weight = col("weight")
    oversized_buckets = materializer(
        members.groupBy("bucket")
        .agg(
            F.sum(weight).alias("all"),
            F.sum(when(is_settled, 0).otherwise(weight)).alias("open"),
        )
        .filter(col("all") > block_weight)
        .select(
            "bucket",
            greatest(ceil(col("open") / block_weight), lit(1)).alias("open_blocks"),
            ceil((col("all") - col("open")) / block_weight).alias("settled_blocks"),
        )
    )
    n_open_blocks = coalesce("open_blocks", lit(1))
    n_settled_blocks = coalesce("settled_blocks", lit(0))
    in_settled_block = is_settled & (n_settled_blocks > 0)
    node_hash = xxhash64("node")
    block = when(
        in_settled_block, n_open_blocks + pmod(node_hash, n_settled_blocks)
    ).otherwise(pmod(node_hash, n_open_blocks))
    n_tiles = when(in_settled_block, n_open_blocks).otherwise(
        n_open_blocks + n_settled_blocks
    )
    return (
        members.join(with_join_hint(oversized_buckets), "bucket", "left")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("weight", "settled", "open_blocks", "settled_blocks", "partner")
    )


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a boolean mask that selects each pair between them once."""
    block = tile["block"].to_numpy()
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    return (
        left,
        right,
        (
            left[:, None] < right
            if low == high
            else np.ones((len(left), len(right)), bool)
        ),
    )


def search_tiles(
    tiles: DataFrame,
    full_data: DataFrame,
    prefilter: Callable[[pa.RecordBatch], Pairs],
    verify: Callable[[pa.RecordBatch, Pairs], pa.RecordBatch],
    output_schema: str,
    materializer: Materializer,
) -> DataFrame:
    """Find candidate pairs with ``prefilter``, join their nodes to ``full_data`` and return ``verify``'s output."""
    candidates = materializer(
        map_groups(
            tiles,
            _TILE_KEY,
            lambda tile: tile.take(np.union1d(*prefilter(tile))),
            tiles.schema,
        )
    )
    return map_groups(
        candidates.join(full_data, "node"),
        _TILE_KEY,
        lambda tile: verify(tile, prefilter(tile)),
        output_schema,
    )
