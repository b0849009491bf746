"""Near-duplicate embedding detection, using binary codes to select pairs for exact cosine comparison.

Identical vectors are collapsed into one node. Nodes are bucketed by LSH key, and key length grows with the dataset
to keep bucket sizes roughly constant. Only the codes are shuffled to the buckets. Full vectors are fetched for
members whose error bounds allow a match, and each tile returns counts and spanning edges rather than all pairs.

A very large, tight cluster of distinct vectors is detected as a clique, and its edges are counted without pairwise
comparison. Only a very large cluster with similarities near the threshold takes quadratic time, in bounded tiles.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    exists,
    explode,
    expr,
    forall,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from wardlight.llm.arrays import run_offsets, unpack_rows
from wardlight.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    deduplicate_nodes,
    find_local_components,
    with_canonical_keys,
)
from wardlight.llm.frames import row_key
from wardlight.llm.rotated_codes import (
    CODE_SCHEMA,
    RotatedCodes,
    as_matrix,
    rescale_vectors,
)
from wardlight.llm.tiles import Pairs, assign_tiles, search_tiles, split_tile
from wardlight.llm.vector_cliques import find_cliques
from wardlight.operators.keyed import with_join_hint
from wardlight.workspace import Materializer, materialize, scratch

# A bucket id packs the vector dimension, LSH table index and key. These are the bit widths of the last two.
_TABLE_BITS, _KEY_BITS = 14, 32


def find_similar_vector_groups(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_probability: float = 1e-6,
    bucket_vectors: int = 1024,
    seed: int = 1,
) -> DataFrame:
    """Group rows by ``embedding`` similarity, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows match if their double-precision cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is missed with probability about ``miss_probability`` at any dataset size, and pairs below it never
    match. ``n_links`` counts each row's direct matches. ``component_id`` is the smallest ``vec_id`` in the row's
    connected component, and ``kept`` is true if it equals the row's id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing. Vectors of different
    dimensions never match. Duplicate rows match each other. Rows with null ids are matched normally, and
    ``component_id`` is null only if every id in the component is null.
    """
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError("threshold must be in (0, 1] and miss_probability in (0, 1)")
    with scratch(embeddings.sparkSession) as persist:
        rows = persist(
            embeddings.select(
                row_key("vec_id", "embedding").alias("key"),
                monotonically_increasing_id().alias("row"),
                _fingerprint(col("embedding")).alias("fingerprint"),
                "embedding",
            )
        )
        nodes = persist(deduplicate_nodes(rows, "embedding"))
        key_bits = min(
            math.ceil(math.log2(max(nodes.count() / bucket_vectors, 1))), _KEY_BITS
        )
        codes = RotatedCodes(threshold, key_bits, miss_probability, seed)
        if codes.tables > 2**_TABLE_BITS:
            raise ValueError("so low a threshold needs larger buckets")
        edges = persist(
            _find_links(
                nodes.select("node", "copies", "embedding"),
                codes,
                2 * bucket_vectors,
                persist,
            )
        )

        match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        roots = find_connected_components(edges.filter("node != root"), persist)
        groups = with_canonical_keys(
            nodes.drop("embedding").join(match_counts, "node", "left"), roots
        )
        vec_id = col("key.id")
        component_id = coalesce("keeper", "key").id
        return materialize(
            rows.join(groups, "fingerprint", "left").select(
                vec_id.alias("vec_id"),
                (
                    coalesce(col("copies") - 1, lit(0)) + coalesce("partners", lit(0))
                ).alias("n_links"),
                component_id.alias("component_id"),
                vec_id.eqNullSafe(component_id).alias("kept"),
            )
        )


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other input."""
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    digest = struct(
        xxhash64(vector).alias("high"), xxhash64(lit("low"), vector).alias("low")
    )
    return when(is_finite & exists(vector, lambda value: value != 0), digest)


def _find_links(
    vectors: DataFrame, codes: RotatedCodes, block_size: int, keep: Materializer
) -> DataFrame:
    """Return (``node``, ``root``) edges with partial match counts in ``partners``, to be summed per node."""
    encoded = keep(
        vectors.mapInArrow(
            partial(_encode_vectors, codes), f"node long, size long, {CODE_SCHEMA}"
        )
    )
    cliques = find_cliques(
        vectors, _assign_lsh_buckets(encoded, 1), codes.threshold, block_size, keep
    )
    clique_members = vectors.join(cliques, "node")
    clique_totals = clique_members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    clique_edges = clique_members.join(broadcast(clique_totals), "clique").selectExpr(
        "node", "root", "rows - copies"
    )

    members = _assign_lsh_buckets(encoded.join(cliques, "node", "left"), codes.tables)
    clique_sizes = (
        members.filter("clique IS NOT NULL").groupBy("bucket", "clique").count()
    )
    largest_cliques = keep(
        clique_sizes.groupBy("bucket").agg(max_by("clique", "count").alias("largest"))
    )
    tiling_columns = {
        "clique": coalesce("clique", lit(-1)),
        "settled": expr("(clique = largest) IS TRUE"),
        "weight": lit(1),
    }
    members = (
        members.join(with_join_hint(largest_cliques), "bucket", "left")
        .withColumns(tiling_columns)
        .drop("largest")
    )
    find_candidates = partial(_find_candidate_pairs, codes)
    verify = partial(_verify_pairs, codes.threshold)
    tiles = assign_tiles(members, block_size, keep)
    return search_tiles(
        tiles, vectors, find_candidates, verify, f"{EDGE_SCHEMA}, partners long", keep
    ).union(clique_edges)


def _encode_vectors(
    codes: RotatedCodes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["embedding"]).to_numpy()
        for size in np.unique(sizes):
            sub_batch = batch.filter(sizes == size)
            encoded = pa.RecordBatch.from_struct_array(
                codes.encode(as_matrix(sub_batch["embedding"]))
            )
            yield encoded.add_column(0, "node", sub_batch["node"]).add_column(
                1, "size", pa.repeat(int(size), len(sub_batch))
            )


def _assign_lsh_buckets(encoded: DataFrame, num_tables: int) -> DataFrame:
    table = col("table")
    key = conv(F.hex(col("keys").substr(table * 4 + 1, lit(4))), 16, 10).cast("long")
    bucket = shiftleft(shiftleft("size", _TABLE_BITS) + table, _KEY_BITS) + key
    exploded = encoded.withColumn(
        "table", explode(sequence(lit(0), lit(num_tables - 1)))
    )
    return exploded.withColumn("bucket", bucket).drop("size")


def _find_candidate_pairs(codes: RotatedCodes, tile: pa.RecordBatch) -> Pairs:
    """Return a tile's pairs not pruned by the error bounds. Each is handled in the first table where it collides."""
    left, right, pair_mask = split_tile(tile)
    clique_ids = tile["clique"].to_numpy()
    if clique_ids.max() >= 0:
        pair_mask &= (clique_ids[left][:, None] != clique_ids[right]) | (
            clique_ids[right] < 0
        )
    if not pair_mask.any():
        return left[:0], right[:0]
    cosines, margin = codes.estimates(tile.take(left), tile.take(right))
    row, column = np.divmod(
        np.flatnonzero(pair_mask & (cosines >= codes.threshold - margin)), len(right)
    )
    left, right = left[row], right[column]
    for keys in unpack_rows(tile["keys"], np.uint32).T[: tile["table"][0].as_py()]:
        keys_differ = keys[left] != keys[right]
        left = left[keys_differ]
        right = right[keys_differ]
    return left, right


def _verify_pairs(
    threshold: float, tile: pa.RecordBatch, pairs: Pairs
) -> pa.RecordBatch:
    """Verify ``pairs`` by exact cosine, returning each matched node's component root and number of matching rows."""
    vectors = rescale_vectors(as_matrix(tile["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    left, right = pairs
    dot_products = np.empty(len(left))
    for start, end in pairwise(run_offsets(left)):
        dot_products[start:end] = vectors[right[start:end]] @ vectors[left[start]]
    is_match = dot_products / (norms[left] * norms[right]) >= threshold
    left, right = left[is_match], right[is_match]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    np.add.at(match_counts, left, copies[right])
    np.add.at(match_counts, right, copies[left])
    roots = nodes[find_local_components(len(nodes), left, right)]
    return pa.record_batch(
        {"node": nodes, "root": roots, "partners": match_counts}
    ).filter(match_counts > 0)
