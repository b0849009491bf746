"""Find large cliques of similar vectors without pairwise comparisons.

Two vectors within half the threshold angle of a centroid are within the threshold angle of each other. Centroids are
estimated from samples of the largest buckets, and every vector is then checked exactly. An inaccurate or missing
centroid never drops an edge: it only leaves more pairs for the tiled comparison.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, lit, row_number, xxhash64

from wardlight.llm.rotated_codes import as_matrix, normalize_vectors
from wardlight.llm.tasks import map_groups, sliced_udf
from wardlight.workspace import Materializer

# Limit the amount of data that is collected and broadcast.
_MAX_CENTRES, _MEMBERS_PER_GUESS = 1024, 64
# Margin in radians subtracted from the clique radius, far larger than any floating-point error.
_SAFETY_MARGIN = 1e-6


def find_cliques(
    vectors: DataFrame,
    node_buckets: DataFrame,
    threshold: float,
    hot_bucket_size: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the ``clique`` id of each ``node`` in a clique. ``node_buckets`` maps each node to one ``bucket``."""
    empty_cliques = vectors.select("node", lit(0).alias("clique")).limit(0)
    bucket_sizes = (
        node_buckets.groupBy("bucket").count().filter(col("count") > hot_bucket_size)
    )
    hot_buckets = materializer(
        bucket_sizes.orderBy(desc("count"), "bucket").limit(_MAX_CENTRES)
    )
    radius = math.acos(threshold) / 2 - _SAFETY_MARGIN
    if radius <= 0 or hot_buckets.isEmpty():
        return empty_cliques

    sample_rank = row_number().over(
        Window.partitionBy("bucket").orderBy(xxhash64("node"))
    )
    ranked_nodes = node_buckets.join(broadcast(hot_buckets), "bucket").select(
        "bucket", "count", "node", sample_rank.alias("draw")
    )
    samples = vectors.join(
        broadcast(ranked_nodes.filter(col("draw") <= _MEMBERS_PER_GUESS)), "node"
    )
    estimates = map_groups(
        samples,
        ["bucket"],
        partial(_estimate_centroid, threshold),
        "count long, centre array<double>",
    )
    # Sort by bucket size so a group spanning several buckets is assigned to the largest bucket's centroid.
    centroids = (
        estimates.toArrow()
        .sort_by([("count", "descending")])["centre"]
        .combine_chunks()
    )
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)
    assign_clique = sliced_udf(
        lambda batch: _assign_to_first_matching_centroid(
            batch, broadcast_centroids.value, math.cos(radius)
        ),
        "int",
    )
    return materializer(
        vectors.select("node", assign_clique("embedding").alias("clique"))
    ).filter("clique >= 0")


def _estimate_centroid(threshold: float, sample: pa.RecordBatch) -> pa.RecordBatch:
    """Find the sampled vector with the most neighbors and return the mean direction of those neighbors."""
    unit_vectors = normalize_vectors(as_matrix(sample["embedding"]))
    is_neighbor = unit_vectors @ unit_vectors.T >= threshold
    centroid = normalize_vectors(
        unit_vectors[is_neighbor[is_neighbor.sum(axis=1).argmax()]].sum(
            axis=0, keepdims=True
        )
    )
    return pa.record_batch({"count": sample["count"][:1], "centre": centroid.tolist()})


def _assign_to_first_matching_centroid(
    vectors: pa.ListArray, centroids: pa.ListArray, min_cosine: float
) -> pa.Array:
    vector_dims, centroid_dims = (
        pc.list_value_length(column).to_numpy() for column in (vectors, centroids)
    )
    clique_ids = np.full(len(vectors), -1, np.int32)
    for dim in np.intersect1d(vector_dims, centroid_dims):
        row_indices = np.flatnonzero(vector_dims == dim)
        centroid_ids = np.flatnonzero(centroid_dims == dim)
        is_match = (
            normalize_vectors(as_matrix(vectors.take(row_indices)))
            @ as_matrix(centroids.take(centroid_ids)).T
            >= min_cosine
        )
        clique_ids[row_indices] = np.where(
            is_match.any(axis=1), centroid_ids[is_match.argmax(axis=1)], -1
        )
    return pa.array(clique_ids)
