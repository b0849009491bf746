"""Connected components for deduplication: collapse exact duplicates into nodes, then group connected nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, first, posexplode

from wardlight.workspace import Materializer

EDGE_SCHEMA = "node long, root long"

# Number of edges a task buffers before contracting them.
_MAX_EDGES_IN_MEMORY = 2**20


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, given edges between ``src`` and ``dst``."""
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent


def find_connected_components(
    edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given ``(node, root)`` edges.

    Each iteration contracts every partition's edges into star graphs, then applies pointer jumping. Star edges are
    partitioned by leaf, so a node receives at most one edge from each task regardless of its degree.
    """
    edges = edges.select("node", "root").mapInArrow(_contract_edges, EDGE_SCHEMA)
    while True:
        star_edges = materializer(
            edges.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _are_disjoint_stars(star_edges):
            return star_edges
        parents = star_edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        edges = star_edges.join(_force_shuffle(parents), "root", "left").withColumn(
            "root", coalesce("above", "root")
        )


def deduplicate_nodes(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one ``node`` per non-null ``fingerprint``, with its row count (``copies``) and minimum ``key``.

    ``df`` must have a unique ``row`` ID. ``passthrough_cols`` are retained and must be equal across duplicates.
    """
    return (
        df.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("row").alias("node"),
            F.min("key").alias("key"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in passthrough_cols),
        )
    )


def with_canonical_keys(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace ``key`` in the output of `deduplicate_nodes` with ``keeper``, the minimum key in the component."""
    nodes_with_root = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    canonical_keys = nodes_with_root.groupBy("root").agg(F.min("key").alias("keeper"))
    return nodes_with_root.join(_force_shuffle(canonical_keys), "root").drop(
        "key", "root"
    )


def _force_shuffle(df: DataFrame) -> DataFrame:
    """Force a shuffle. Spark splits a skewed component only if both join sides are shuffled just for that join."""
    return df.hint("rebalance")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.column_stack([batch["node"], batch["root"]]))
        num_edges += len(batch)
        if num_edges >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(np.concatenate(buffer))
            buffer, num_edges = [], 0
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[find_local_components(len(nodes), endpoints[::2], endpoints[1::2])]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _are_disjoint_stars(star_edges: DataFrame) -> bool:
    """Check for convergence: every leaf has exactly one root and is not itself a root."""
    endpoints = star_edges.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("uses")
    )
    return degrees.filter("has_root = 1 AND uses > 1").count() == 0
