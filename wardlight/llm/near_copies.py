"""Near-duplicate document detection using MinHash LSH, Bayesian pruning and exact verification.

1. Documents with identical shingle sets are collapsed into a single node.
2. Nodes whose signatures match in a band share an LSH bucket. Each is compared with the bucket's leader (its
   smallest node), which connects most near-duplicate groups in a linear number of comparisons.
3. Buckets that still span multiple components are split into tiles and searched for all cross-component pairs, so
   no candidate is missed. Only this step is superlinear, and its pairs are never materialized as rows.

In both searches, a pair must pass the sequential test before its full shingle sets are fetched and compared.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    xxhash64,
)

from wardlight.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    unpack_rows,
)
from wardlight.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    deduplicate_nodes,
    with_canonical_keys,
)
from wardlight.llm.frames import row_key, unique_column_name
from wardlight.llm.minhash import SKETCH_SCHEMA, MinHash
from wardlight.llm.tasks import sliced_udf, use_small_batches
from wardlight.llm.tiles import Pairs, assign_tiles, search_tiles, split_tile
from wardlight.operators.keyed import with_join_hint
from wardlight.workspace import Materializer, materialize, scratch

# Target documents per block when splitting a large bucket. Blocks hold fewer if documents exceed _SHINGLES_PER_DOC.
BLOCK_DOCS = 256
_SHINGLES_PER_DOC = 1024


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it equals the row's
    id. Texts that are null or have no words match nothing. Repeated rows are exact duplicates. Rows with null ids
    are matched normally, and ``component_id`` is null only if every id in the component is null.
    """
    with scratch(docs.sparkSession) as persist:
        return materialize(
            _assign_canonical_keys(docs, minhash, block_docs, persist).select(
                col("key.id").alias("doc_id"),
                "n_shingles",
                col("keeper.id").alias("component_id"),
                col("key.id").eqNullSafe(col("keeper.id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, the first by `row_key`, with all its columns."""
    key_col = unique_column_name(docs, "key")
    with scratch(docs.sparkSession) as persist:
        duplicate_keys = materialize(
            _assign_canonical_keys(docs, minhash, block_docs, persist)
            .groupBy(
                col("key").alias(key_col), (col("key") == col("keeper")).alias("kept")
            )
            .count()
            .filter("count > 1 OR NOT kept")
        )
    keyed_docs = docs.withColumn(key_col, row_key())
    unique_docs = keyed_docs.join(
        with_join_hint(duplicate_keys.select(key_col)), key_col, "anti"
    )
    deduplicated_docs = keyed_docs.join(
        with_join_hint(duplicate_keys.filter("kept").select(key_col)), key_col, "semi"
    ).dropDuplicates([key_col])
    return unique_docs.union(deduplicated_docs).drop(key_col)


def _assign_canonical_keys(
    docs: DataFrame, minhash: MinHash, block_docs: int, persist: Materializer
) -> DataFrame:
    use_small_batches(docs.sparkSession)
    texts = docs.select(row_key().alias("key"), "text")
    sketches = texts.select(
        "key", sliced_udf(minhash.sketch, SKETCH_SCHEMA)("text").alias("sketch")
    )
    rows = persist(
        sketches.select("key", monotonically_increasing_id().alias("row"), "sketch.*")
    )
    nodes = persist(deduplicate_nodes(rows, "n_shingles", "signature"))
    members = _assign_lsh_buckets(nodes, minhash, persist)
    candidates = persist(nodes.join(members, "node", "semi"))
    shingle_sets = persist(_compute_shingle_sets(texts, candidates, minhash))

    roots = find_connected_components(
        persist(
            _link_to_bucket_leaders(members, candidates, shingle_sets, minhash, persist)
        ),
        persist,
    )
    unresolved = _find_unresolved_members(members, roots, persist).join(
        candidates, "node"
    )
    weight = greatest("n_shingles", lit(_SHINGLES_PER_DOC)).alias("weight")
    tiles = assign_tiles(
        persist(
            unresolved.select(
                "bucket", "band", "node", "root", "settled", "signature", weight
            )
        ),
        block_docs * _SHINGLES_PER_DOC,
        persist,
    )
    new_edges = persist(
        search_tiles(
            tiles,
            shingle_sets,
            partial(_find_candidate_pairs, minhash),
            partial(_verify_pairs, minhash),
            EDGE_SCHEMA,
            persist,
        )
    )
    if not new_edges.isEmpty():
        roots = find_connected_components(roots.union(new_edges), persist)

    canonical_keys = with_canonical_keys(
        nodes.select("fingerprint", "node", "key"), roots
    )
    canonical_key = coalesce("keeper", "key").alias("keeper")
    return rows.join(canonical_keys, "fingerprint", "left").select(
        "key", "n_shingles", canonical_key
    )


def _assign_lsh_buckets(
    nodes: DataFrame, minhash: MinHash, persist: Materializer
) -> DataFrame:
    """Return the members of each multi-node bucket, with its ``band``, ``size`` and ``leader`` (smallest node)."""
    band = col("band")
    band_signature = col("signature").substr(
        band * minhash.band_hashes + 1, lit(minhash.band_hashes)
    )
    banded = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    ).select(xxhash64(band, band_signature).alias("bucket"), band, "node")
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("leader")
    )
    return persist(
        banded.join(with_join_hint(persist(buckets.filter("size > 1"))), "bucket")
    )


def _compute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute ``shingles`` for the candidates only, which is cheaper than storing them for every document."""
    shingles_udf = sliced_udf(
        lambda batch: pa.array(
            [shingles.tobytes() for shingles in minhash.shingle_sets(batch)]
        ),
        "binary",
    )
    candidate_texts = texts.join(
        with_join_hint(candidates.select("key", "node")), "key"
    ).select("node", "text")
    return candidate_texts.dropDuplicates(["node"]).select(
        "node", shingles_udf("text").alias("shingles")
    )


def _link_to_bucket_leaders(
    members: DataFrame,
    candidates: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    persist: Materializer,
) -> DataFrame:
    def passes_pruning(
        node_signatures: pa.Array, leader_signatures: pa.Array
    ) -> pa.Array:
        signatures = unpack_rows(
            pa.concat_arrays([node_signatures, leader_signatures]), np.uint8
        )
        left = np.arange(len(node_signatures))
        return pa.array(
            np.isin(
                left,
                minhash.survivors(signatures, left, left + len(node_signatures))[0],
            )
        )

    def is_similar(node_shingles: pa.Array, leader_shingles: pa.Array) -> pa.Array:
        intersection_sizes, total_sizes = np.zeros((2, len(node_shingles)), np.int64)
        for i, pair in enumerate(zip(node_shingles, leader_shingles, strict=True)):
            merged = np.sort(
                np.concatenate(
                    [
                        np.frombuffer(shingles.as_buffer(), np.uint64)
                        for shingles in pair
                    ]
                )
            )
            intersection_sizes[i], total_sizes[i] = np.count_nonzero(
                merged[1:] == merged[:-1]
            ), len(merged)
        return pa.array(minhash.links(intersection_sizes, total_sizes))

    pairs = (
        members.filter("node != leader")
        .select("node", col("leader").alias("root"))
        .distinct()
    )
    candidate_pairs = _filter_pairs(
        pairs,
        candidates.select("node", "signature"),
        arrow_udf(passes_pruning, "boolean"),
    )
    return _filter_pairs(
        persist(candidate_pairs), shingle_sets, arrow_udf(is_similar, "boolean")
    )


def _filter_pairs(
    pairs: DataFrame, node_values: DataFrame, predicate: Callable[..., Column]
) -> DataFrame:
    """Return the pairs whose two values, looked up in a (node, value) table, satisfy ``predicate``."""
    # Spark splits skewed joins by byte size, so attach the node values before joining on a potentially hot root key.
    joined = pairs.join(node_values.toDF("node", "own"), "node").join(
        node_values.toDF("root", "other"), "root"
    )
    return joined.filter(predicate("own", "other")).select("node", "root")


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, persist: Materializer
) -> DataFrame:
    """Return members of buckets with unchecked cross-component pairs, marking the largest component ``settled``."""
    members_with_roots = persist(
        members.filter("size > 2")
        .join(roots, "node", "left")
        .select("bucket", "band", "node", coalesce("root", "node").alias("root"))
    )
    unresolved_buckets = persist(
        members_with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(count("*").alias("components"), max_by("root", "count").alias("largest"))
        .filter("components > 1")
    )
    return members_with_roots.join(unresolved_buckets, "bucket").withColumn(
        "settled", col("root") == col("largest")
    )


def _find_candidate_pairs(minhash: MinHash, tile: pa.RecordBatch) -> Pairs:
    """Return a tile's cross-component pairs that pass pruning. Each pair is handled only in its first shared band."""
    left, right, pair_mask = split_tile(tile)
    roots = tile["root"].to_numpy()
    signatures = unpack_rows(tile["signature"], np.uint8)
    row, column = np.nonzero(pair_mask & (roots[left][:, None] != roots[right]))
    left, right = left[row], right[column]
    for keys in minhash.band_keys(signatures)[: tile["band"].to_numpy().min()]:
        if not len(left):
            break
        keys_differ = keys[left] != keys[right]
        left = left[keys_differ]
        right = right[keys_differ]
    return minhash.survivors(signatures, left, right)


def _verify_pairs(
    minhash: MinHash, tile: pa.RecordBatch, pairs: Pairs
) -> pa.RecordBatch:
    """Verify pairs exactly and return edges that merge matching components. Already connected pairs are skipped."""
    data, offsets = flatten_bytes(tile["shingles"])
    unique_shingles, shingle_ids = np.unique(data.view(np.uint64), return_inverse=True)
    starts = offsets[:-1] // 8
    sizes = np.diff(offsets) // 8
    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()
    in_source_set = np.zeros(len(unique_shingles), bool)
    left, right = pairs
    for start, end in pairwise(run_offsets(left)):
        source, targets = left[start], right[start:end]
        targets = targets[roots[targets] != roots[source]]
        if not len(targets):
            continue
        source_set = shingle_ids[starts[source] : starts[source] + sizes[source]]
        in_source_set[source_set] = True
        hits = in_source_set[
            shingle_ids[concat_ranges(starts[targets], sizes[targets])]
        ]
        in_source_set[source_set] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
        )
        matches = targets[
            minhash.links(intersection_sizes, sizes[source] + sizes[targets])
        ]
        if len(matches):
            roots[np.isin(roots, roots[matches])] = roots[source]
    _, first_idx = np.unique(initial_roots, return_index=True)
    return pa.record_batch(
        {"node": initial_roots[first_idx], "root": roots[first_idx]}
    ).filter(initial_roots[first_idx] != roots[first_idx])
