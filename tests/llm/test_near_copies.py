"""Tests for near-duplicate detection in documents and embeddings against all-pairs comparison."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_docs_df,
    random_words,
    records,
)
from wardlight.llm import near_vectors, queries
from wardlight.llm.arrays import unpack_rows
from wardlight.llm.components import EDGE_SCHEMA, find_connected_components
from wardlight.llm.minhash import MinHash
from wardlight.llm.near_copies import drop_near_duplicates, find_near_duplicate_groups
from wardlight.llm.near_vectors import find_similar_vector_groups
from wardlight.llm.rotated_codes import RotatedCodes
from wardlight.llm.tiles import assign_tiles
from wardlight.llm.vector_cliques import find_cliques
from wardlight.workspace import materialize


def mutate_words(rng: random.Random, words: list[str], n_changes: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = random_words(rng, 1)[0]
    return words


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def expected_vector_groups(rows, threshold=0.95):
    def is_valid_vector(vector):
        return (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        )

    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = {
        i: np.array(vector) / math.hypot(*vector)
        for i, (_, vector) in enumerate(rows)
        if is_valid_vector(vector)
    }

    def are_similar(a, b):
        return (
            a != b
            and len(unit_vectors.get(a, ())) == len(unit_vectors[b])
            and unit_vectors[a] @ unit_vectors[b] >= threshold
        )

    neighbours = [
        [b for b in unit_vectors if are_similar(a, b)] for a in range(len(rows))
    ]
    component_ids = plain.find_component_ids(
        ids, [(a, b) for a, adjacent in enumerate(neighbours) for b in adjacent]
    )
    return [
        (ids[i], len(neighbours[i]), component_id, ids[i] == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def test_connected_components_of_chain_star_and_random_graph(spark, scattered):
    rng = random.Random(0)
    chain = rng.sample(range(1500), 1500)
    edges = [*zip(chain, chain[1:]), *((2999, leaf) for leaf in range(1500, 2999))]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(700)
    ]
    expected = [
        (node, root)
        for node, root in enumerate(plain.find_component_ids(range(4000), edges))
        if node != root
    ]

    assert to_multiset(
        find_connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), materialize
        )
    ) == to_multiset(expected)


def test_tiles_cover_unresolved_pairs_once_and_scale_linearly_for_resolved_nodes(spark):
    members_df = spark.range(400).selectExpr(
        "0L AS bucket", "id AS node", "1 AS weight", "id >= 30 AS settled"
    )
    tiles = {}
    for row in (assignments := assign_tiles(members_df, 20, materialize).collect()):
        tiles.setdefault((row.low_block, row.high_block), []).append(row)
    pairs = [
        (a.node, b.node)
        for (low, high), rows in tiles.items()
        for a in rows
        for b in rows
        if a.node < b.node and {a.block, b.block} == {low, high}
    ]

    assert to_multiset(pairs) == to_multiset(
        (a, b) for a in range(30) for b in range(a + 1, 400)
    )
    assert max(map(len, tiles.values())) < 70 and len(assignments) < 4 * 400


def test_sequential_test_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs():
    minhash = MinHash(percent=80)
    rng = random.Random(0)
    left_indices = np.arange(0, 1000, 2)

    def count_retained_pairs(shared_shingles: int) -> int:
        originals = [random_words(rng, 104) for _ in left_indices]
        texts = [
            " ".join(part)
            for words in originals
            for part in (words, words[: shared_shingles + 4])
        ]
        signatures = unpack_rows(
            minhash.sketch(pa.array(texts)).field("signature"), np.uint8
        )
        return len(minhash.survivors(signatures, left_indices, left_indices + 1)[0])

    assert count_retained_pairs(80) == 500
    assert count_retained_pairs(45) == 0
    assert (
        MinHash(miss_probability=0.1).least_agreements[32]
        > minhash.least_agreements[32]
    )


def test_document_query_matches_all_pairs_reference(spark, corpus_dir):
    expected = plain.expected_near_duplicate_groups(documents(corpus_dir), 85)

    assert not all(is_kept for *_, is_kept in expected)
    assert to_multiset(
        queries.near_duplicate_documents(spark, corpus_dir)
    ) == to_multiset(expected)


def test_skewed_buckets_miss_no_matches_near_threshold(spark, scattered):
    rng = random.Random(1)
    template = random_words(rng, 150)
    unrelated = random_words(rng, 104)
    # The variants share buckets but are too dissimilar to match each other. Each matches only its own mutated copy.
    variants = [mutate_words(rng, template, 3) for _ in range(120)]
    texts = [*variants, *(mutate_words(rng, variant, 2) for variant in variants)]
    texts += [mutate_words(rng, template, rng.randint(1, 2)) for _ in range(100)]
    texts += [unrelated, unrelated[:89], unrelated[16:]]
    chain = random_words(rng, 100)
    texts += [chain := mutate_words(rng, chain, 1) for _ in range(40)]
    docs = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))

    groups_df = find_near_duplicate_groups(
        make_docs_df(spark, docs), MinHash(percent=85, band_hashes=2), block_docs=25
    )
    assert to_multiset(groups_df) == to_multiset(
        plain.expected_near_duplicate_groups(docs, 85)
    )


def test_groups_and_deduplicates_edge_case_documents(spark):
    long_doc = random_words(random.Random(2), 200_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, "A b\tC"),
        (51, "a  B\nc "),
        (52, "a b c d"),
        (53, "É"),
        (54, "é"),
    ]
    rows += [
        (None, "a b c"),
        (None, "alone"),
        (60, "twice"),
        (60, "twice"),
        (61, "one text"),
        (61, "another text"),
    ]
    rows += [
        (70, " ".join(long_doc)),
        (71, " ".join(long_doc[9000:])),
        (72, " ".join(long_doc[:150_000])),
        (73, None),
        (73, None),
    ]
    docs_df = make_docs_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = plain.expected_near_duplicate_groups(rows, 80)

    assert to_multiset(find_near_duplicate_groups(docs_df)) == to_multiset(expected)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        {row for row, (*_, is_kept) in zip(rows, expected) if is_kept}
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []
    assert find_similar_vector_groups(make_embeddings_df(spark, [])).collect() == []


@pytest.mark.parametrize("dimensions", [3, 64, 200])
def test_similarity_estimates_are_unbiased_and_within_error_margin(dimensions):
    pair, errors = np.zeros((2, dimensions)), []
    pair[:, :2] = [[1, 0], [0.95, math.sqrt(1 - 0.95**2)]]
    for seed in range(300):
        quantizer = RotatedCodes(
            threshold=0.95, key_bits=0, miss_probability=1e-4, seed=seed
        )
        encoded = pa.RecordBatch.from_struct_array(quantizer.encode(pair))
        estimate, margin = quantizer.estimates(encoded[:1], encoded[1:])
        errors.append(estimate.item() - 0.95)
        assert abs(errors[-1]) < margin.item() < 0.25

    assert abs(np.mean(errors)) < 4 * np.std(errors) / math.sqrt(len(errors))


def test_embedding_query_matches_all_pairs_reference(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in records(corpus_dir, "embeddings")
    ]

    assert to_multiset(
        queries.near_duplicate_embeddings(spark, corpus_dir)
    ) == to_multiset(expected_vector_groups(rows))


def test_counts_each_similar_pair_near_threshold_once(spark, scattered):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((150, 48))
    vectors = centroids[
        [0] * 200 + rng.integers(150, size=400).tolist()
    ] + 0.23 * rng.standard_normal((600, 48))
    rows = list(
        zip(
            rng.permutation(700).tolist(),
            [*vectors.tolist(), *vectors[190:210].tolist() * 5],
        )
    )
    expected = expected_vector_groups(rows)

    assert sum(n_links for _, n_links, *_ in expected) > 5000
    assert to_multiset(
        find_similar_vector_groups(make_embeddings_df(spark, rows), bucket_vectors=20)
    ) == to_multiset(expected)


def test_large_dense_cluster_is_counted_as_clique_with_peripheral_matches(
    spark, scattered, monkeypatch
):
    rng, captured_dfs = np.random.default_rng(1), []
    noise_scale = np.repeat([0.05, 0.3, 5.0], [500, 60, 140])[:, None]
    vectors = rng.standard_normal(32) + noise_scale * rng.standard_normal((700, 32))
    rows = list(enumerate([*vectors.tolist(), *vectors[:10].tolist(), [1.0, 2.0]]))

    def find_and_capture_cliques(*args):
        captured_dfs.append(materialize(find_cliques(*args)))
        return captured_dfs[0]

    monkeypatch.setattr(near_vectors, "find_cliques", find_and_capture_cliques)

    assert to_multiset(
        find_similar_vector_groups(make_embeddings_df(spark, rows), bucket_vectors=30)
    ) == to_multiset(expected_vector_groups(rows))
    assert captured_dfs[0].filter("clique = 0").count() >= 500


def test_groups_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_vectors = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2.1e-300],
        [-1.0, -2.0],
        [1.0, 2.0, 0.0],
        [3.0],
        [4.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2 + valid_vectors),
        (None, [1.0, 2.0]),
        (None, [5.0, -1.0]),
        *[(90, [-3.0, 1.0])] * 2,
    ]

    assert to_multiset(
        find_similar_vector_groups(make_embeddings_df(spark, rows))
    ) == to_multiset(expected_vector_groups(rows))
